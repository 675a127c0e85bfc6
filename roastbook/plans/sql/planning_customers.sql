SELECT DISTINCT customer, customer_name FROM customer_master WHERE planning_customer IS NOT NULL
