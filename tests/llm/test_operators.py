"""Operators on training text against small brute-force versions. All rows are made up for the tests."""

import json
import os
import random
import re
import textwrap
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import drop_near_copies
from roastbook.llm.components import connected_components
from roastbook.llm.jaccard_join import ngram_jaccard_join
from roastbook.llm.mixing import mix_documents, mixing_plan
from roastbook.llm.packing import cut, pack_documents
from roastbook.llm.page_text import align, extract_text, parse
from roastbook.llm.private_data import PATTERNS, SIGNS, _revealing, find_private_data, mask
from roastbook.llm.quality_rules import quality_rules
from roastbook.llm.secret_scan import RULES, scan_secrets, trigram_query
from roastbook.llm.tool_calls import link_tool_calls
from roastbook.llm.vector_join import similar_vectors
from roastbook.llm.web_archive import read_archive, record_bytes, write_archive

DOCS = "doc_id long, text string, source string, kinds string"


def prose(seed: int, n: int) -> str:
    """Sentences of invented words."""
    r = random.Random(seed)
    words = ["".join(r.choice("abcdeilmnorst") for _ in range(r.randint(2, 7))) for _ in range(n)]
    return " ".join(w + "." if k % 9 == 8 else w for k, w in enumerate(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, repeated rows, nulls, empty and long texts, and a column that clashes with the operators' own."""
    long = prose(1, 3000)
    near = prose(2, 200)
    rows = [(k, prose(100 + k, 60 + k), "ab"[k % 2], "x") for k in range(20)]
    rows += [(50 + k, near.replace(near.split()[9 * k + 3], "changed", 1), "a", None) for k in range(8)]
    rows += [(30, long, "c", "x"), (31, long.upper().replace(" ", "\n"), "c", "x"), (31, long, "c", "x"), (30, long, "c", "x")]
    rows += [(40, None, None, None), (41, "", "a", "x"), (None, near, "a", "x"), (42, " \t\n", "a", "x"), (43, "Two words", "b", "x"), (44, "two  WORDS", "b", "x")]
    return spark.createDataFrame(rows, DOCS)


def test_jaccard_join_equals_all_pairs(docs):
    rows = docs.collect()
    sets = []
    for r in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", r.text.lower()) if r.text else []
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if None in (rows[i].doc_id, rows[j].doc_id) and sets[i] != sets[j]:
                continue  # a row without an id only links with its exact copies
            if both and 100 * both >= 80 * len(sets[i] | sets[j]):
                a, b = group[i], group[j]
                group = [b if g == a else g for g in group]
    least = {g: min((r.doc_id for r, h in zip(rows, group) if h == g and r.doc_id is not None), default=None) for g in group}
    got = ngram_jaccard_join(docs).collect()
    assert Counter(map(tuple, got)) == Counter((r.doc_id, len(s), least[g]) for r, s, g in zip(rows, sets, group))


def test_one_row_of_each_group_of_near_copies_stays(spark):
    near = prose(2, 200)
    copy = near.replace(near.split()[90], "changed", 1)
    rows = [(1, near), (1, near), (1, copy), (None, copy), (2, near), (None, prose(3, 80)), (None, prose(3, 80)), (3, prose(4, 80)), (3, prose(5, 80)), (4, None)]
    got = drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert len(got) == 5 and {r.text for r in got if r.doc_id == 1} <= {near, copy}
    assert Counter(r.doc_id for r in got) == {1: 1, None: 1, 3: 2, 4: 1}


def test_jaccard_join_of_nothing(docs):
    assert ngram_jaccard_join(docs.filter("doc_id < 0")).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(spark.createDataFrame([(100, 99), (7, 7)], "a long, b long"))
    assert {(r.node, r.component) for r in connected_components(links).collect()} == {(k, 0) for k in range(61)} | {(99, 99), (100, 99)}


def test_quality_rules(spark, docs):
    clean = prose(7, 80) + "."
    rows = [
        (1, clean), (2, clean + "\nHome | About | Contact | Shop | Terms\nAll rights reserved."), (3, "\n".join(["Buy | now | here | and | there"] * 3 + [prose(8, 20)])),
        (4, "again " * 100), (5, None), (6, "A B C D A B C"),
    ]
    got = {r.doc_id: r for r in quality_rules(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert [got[k].kept for k in range(1, 7)] == [True, True, False, False, False, False]
    assert got[2].clean_text == clean
    assert got[3].n_dup_lines == 2
    assert got[4].n_repeat_words == 100 and got[4].base_failed
    assert got[6].n_repeat_words == 6 and got[6].n_words == 7
    assert quality_rules(docs.filter("doc_id < 0")).count() == 0


def test_wrapped_prose_and_other_scripts_pass(spark):
    wrapped = "\n\n".join(textwrap.fill(prose(k, 60).replace(".", "") + ".", 72) for k in range(3))
    hindi, urdu = (" ".join([f"{word}{k}" for k in range(60)]) + mark for word, mark in (("शब्द", "।"), ("لفظ", "۔")))
    menu = " ".join(f"Entry{k}" for k in range(20))
    rows = [(1, wrapped), (2, hindi), (3, urdu), (4, f"{wrapped}\n \n{menu}\n\n"), (5, f"{menu}\nAll rights reserved.\n\n{wrapped}")]
    got = {r.doc_id: r for r in quality_rules(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert [got[k].clean_text for k in (1, 2, 3)] == [wrapped, hindi, urdu]
    assert got[4].clean_text == f"{wrapped}\n \n\n" and got[5].clean_text == f"\n{wrapped}"
    assert all(r.kept for r in got.values())


def test_mixing_meets_targets(docs):
    plan = mixing_plan(docs)
    rows = plan.collect()
    assert {(r.id, r.text_hash, r.copies) for r in rows} == {(r.id, r.text_hash, r.copies) for r in mixing_plan(docs.repartition(5)).collect()}
    total = sum(r.size * r.rows for r in rows)
    targets = {r.source: r.target for r in rows}
    assert sum(targets.values()) == pytest.approx(total)
    for source in targets:
        own = [r for r in rows if r.source == source]
        taken = sum(r.copies * r.size * r.rows for r in own)
        assert max(r.copies for r in own) <= 3
        assert taken <= targets[source] + 1e-6
        assert taken >= targets[source] - max(r.size * r.rows for r in own)
    assert mix_documents(docs).count() == sum(r.copies * r.rows for r in rows)


def test_personal_data_and_mask(spark):
    text = "é Ask ann@mail.example.org, +44 20 7946 0958 or 10.0.0.255; not 10.0.0.256. Card 4111 1111 1111 1111."
    rows = [(1, text), (2, None), (3, "12.10"), (None, "x@y.z")]
    found = find_private_data(spark.createDataFrame(rows, "doc_id int, text string"))
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in found.collect()}
    value = lambda kind, v: (kind, text.index(v), text.index(v) + len(v))
    assert got[1] == [value("email", "ann@mail.example.org"), value("ip", "10.0.0.255"), value("card", "4111 1111 1111 1111"), value("phone", "+44 20 7946 0958")]
    assert got[2] == got[3] == [] and got[None] == [("email", 0, 5)]
    masked = found.filter("doc_id = 1").select(mask(F.lit(text), F.col("spans"))).first()[0]
    assert masked == "é Ask [email], [phone] or [ip]; not 10.0.0.256. Card [card]."


def test_a_name_that_reveals_an_address_is_protected(spark):
    rows = [(k, f"{prose(k, 30)} Write to Brunhilde at b.k@mail.example.org today. {prose(50 + k, 30)}") for k in range(12)]
    rows += [(k, f"{prose(k, 30)} Write to us at any time today.") for k in range(100, 200)]
    for r in find_private_data(spark.createDataFrame(rows, "doc_id int, text string")).collect():
        text = dict(rows)[r.doc_id]
        found = {text[s.start : s.end] for s in r.spans}
        assert found == ({"Brunhilde", "b.k@mail.example.org"} if r.doc_id < 100 else set())


def test_a_revealing_name_is_protected_wherever_it_stands(spark):
    rows = [(k, f"Brunhilde {prose(k, 30)} Write to Brunhilde at b.k@mail.example.org today. {prose(50 + k, 30)} BRUNHILDE") for k in range(12)]
    rows += [(50, f"{prose(50, 30)} We met Brunhilde."), (51, "brunhilde@mail.example.org")]
    rows += [(k, f"{prose(k, 30)} Write to us at any time today.") for k in range(100, 200)]
    for r in find_private_data(spark.createDataFrame(rows, "doc_id int, text string")).collect():
        found = [dict(rows)[r.doc_id][s.start : s.end] for s in r.spans if s.kind == "term"]
        assert found == (["Brunhilde", "Brunhilde", "BRUNHILDE"] if r.doc_id < 50 else ["Brunhilde"] if r.doc_id == 50 else [])


def test_quick_signs_miss_no_text_with_personal_data(spark):
    draw = random.Random(5)
    # Made up for the test: random strings of the characters that addresses and numbers consist of.
    texts = ["".join(draw.choices("a1190.@+- \n", [3, 9, 9, 9, 9, 4, 2, 2, 1, 2, 1], k=60)) for _ in range(3000)]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    plain = spark.createDataFrame([("In 2019, 3.5 million people read 12 books.",), ("",)], "text string")
    for kind, pattern in PATTERNS.items():
        held, sign = F.col("text").rlike(pattern), SIGNS[kind](F.col("text"))
        found, missed = rows.select(F.count_if(held), F.count_if(held & ~sign)).first()
        assert found > 30 and missed == 0, kind
        assert plain.filter(sign).isEmpty(), kind
    empty = spark.createDataFrame([(1, None), (None, "")], "doc_id int, text string")
    assert [r.spans for r in find_private_data(empty).collect()] == [[], []]


def test_copies_and_common_words_hide_no_revealing_term(spark):
    common = prose(9, 60)
    entity = lambda name, mail: f"Write to {name} at {mail} today."
    rows = [(k, f"{prose(k, 30)} {entity('Brunhilde', 'b.k@mail.example.org')}") for k in range(10)]
    rows += [(100 + k, rows[0][1]) for k in range(60)]
    rows += [(200 + k, f"{common} {prose(200 + k, 3)} {entity('Kunigunde', 'k.g@mail.example.org')}") for k in range(60)]
    rows += [(k, f"{common} {prose(k, 30)} Write to us at any time today.") for k in range(1000, 1200)]
    for r in find_private_data(spark.createDataFrame(rows, "doc_id int, text string")).collect():
        found = {dict(rows)[r.doc_id][s.start : s.end] for s in r.spans if s.kind == "term"}
        assert found == ({"Brunhilde"} if r.doc_id < 200 else {"Kunigunde"} if r.doc_id < 1000 else set())


def test_secrets(spark):
    key, digest = "AKIA" + "Q7" * 8, "0af1" * 8  # made up for the test
    rows = [(1, f"é Password: hunter2hunter2 {key}"), (2, digest), (3, "a plain text"), (4, None), (None, f"x {key}"), (1, f"secret=short {digest}")]
    docs = spark.createDataFrame(rows, "doc_id int, text string").withColumn("kinds", F.lit(1))
    got = [(r.doc_id, r.text, [(s.kind, s.start, s.end) for s in r.secrets]) for r in scan_secrets(docs, redact=lambda kind: f"[{kind}]").collect()]
    assert sorted(got, key=str) == sorted([
        (1, "é [assign] [access]", [("assign", 2, 26), ("access", 27, 47)]), (2, "[hex]", [("hex", 0, 32)]), (3, "a plain text", []), (4, None, []),
        (None, "x [access]", [("access", 2, 22)]), (1, "secret=short [hex]", [("hex", 13, 45)]),
    ], key=str)


def test_trigram_queries():
    assert trigram_query("abcd|xyz") == ("or", (("and", ("abc", "bcd")), "xyz"))
    assert trigram_query("ab?cd") == ("or", ("acd", ("and", ("abc", "bcd"))))
    assert trigram_query("a+b[0-9]*cde") == "cde"
    assert trigram_query("[0-9]+ab") is True


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
def test_packing_is_a_round_trip(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(docs, path, with_ids=True).collect()
    tokenizer = Tokenizer.from_file(path)
    want = Counter((r.doc_id, len(ids), tuple(ids)) for r in docs.collect() for ids in [[*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1]])
    whole = Counter((p.doc_id, p.length, tuple(p.ids)) for p in pieces if p.length == p.doc_tokens)
    assert whole == Counter({k: n for k, n in want.items() if (k[0], k[1]) in {(a, b) for a, b, _ in whole}})
    assert sum(p.length for p in pieces) == sum(n * k[1] for k, n in want.items())
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= 2048


def test_cut_covers_every_length():
    for n in range(1, 5000):
        pieces = cut(n)
        assert sum(size for _, size in pieces) == n and all(k * size <= 2048 for k, size in pieces)


def test_archive_round_trip(spark, tmp_path):
    body = "<p>é</p>" + "x" * 1000
    rows = [(1, "http://a.example/", body), (3, "http://b.example/\r\nx", body), (2, None, body), (4, "u", "short"), (5, "u", "short"), (6, "u", None), (None, "u", body)]
    write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "archive"))
    got = {(r.page_id): r for r in read_archive(spark, str(tmp_path / "archive")).withColumn("record", record_bytes()).collect()}
    assert {k: bytes(r.payload).decode() for k, r in got.items()} == {k: h or "" for k, _, h in rows}
    assert {k: (r.record_type, r.refers_to) for k, r in got.items()} == {
        1: ("revisit", 3), 2: ("revisit", 3), None: ("revisit", 3), 3: ("response", None), 4: ("response", None), 5: ("response", None), 6: ("response", None),
    }
    assert bytes(got[3].record).endswith(body.encode() + b"\r\n\r\n") and b"example/%0D%0Ax\r\n" in bytes(got[3].record)


def test_vector_links_equal_all_pairs(spark):
    r = np.random.default_rng(3)
    rows = []
    for k in range(40):
        centre = r.normal(size=16)
        rows += [(8 * k + i, (centre + r.normal(size=16) * 0.08 * i).tolist(), k % 3) for i in range(6)]
    rows += [(900, rows[0][1], 0), (901, rows[0][1], None), (902, [0.0] * 16, 0), (903, None, 0), (904, [1.0, None], 0), (905, [float("nan")] * 16, 0), (906, [], 0)]
    good = {i: (np.array(v) / np.linalg.norm(v), label) for i, v, label in rows if i < 901}
    links = {i: {j for j in good if j != i and good[j][1] == good[i][1] and good[i][0] @ good[j][0] >= 0.93} for i in good}
    got = {x.vec_id: x for x in similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert all(got[i].n_links <= len(links[i]) for i in good)
    assert sum(got[i].n_links for i in good) >= 0.95 * sum(map(len, links.values()))
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(901, 907))


def test_page_text(spark):
    article = "<article class='post'><h1>Title &amp; more</h1><p>Text {k} of\n the<br>page &copy;<p><b>Second</b> part {k}.</p><div id=comments><p>Nice!</p></div></article>"
    page = "<html><head><title>t</title></head><body><nav><a>Home</a></nav><div>Our shop is open every day</div>" + article + "<script>var x='<p>no</p>'</script><footer>f</footer>"
    rows = [(k, "http://Shop.example/x", page.replace("{k}", str(k)).replace("Title", f"Title {k}")) for k in range(12)] + [(20, None, None), (21, "http://one.example", "<p>Only &lt;one&gt;</p>tail")]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {k: f"Title {k} & more\nText {k} of the page ©\nSecond part {k}." for k in range(12)} | {20: "", 21: "Only <one>\ntail"}


def test_tool_calls(spark):
    calls = '[{"id":"b","name":"add","arguments":{"y":{"$result":"a"},"x":1}},{"id":"a","name":"add","arguments":{"x":"one"}},{"id":"c","name":"none","arguments":{}}]'
    rows = [(1, 0, None, calls, None), (1, 1, "sum é", None, "a"), (1, 2, "later", None, "a"), (2, 0, "text", "no JSON", None), (None, 0, None, calls, None)]
    messages = spark.createDataFrame(rows, "conv_id long, turn int, content string, tool_calls string, tool_call_id string")
    schema = {"add": {"type": "object", "properties": {"x": {"type": "integer"}}, "required": ["x"]}}
    got = {r.call_id: r for r in link_tool_calls(messages, schema).filter("conv_id = 1").collect()}
    assert {k: (r.step, r.result_turn, r.errors) for k, r in got.items()} == {
        "a": (0, 1, [".x: not of type integer"]), "b": (1, None, []), "c": (0, None, ["unknown tool"]),
    }
    assert got["a"].exchange == '{"arguments":{"x":"one"},"id":"a","name":"add","result":"sum é"}'
    assert got["b"].exchange == '{"arguments":{"x":1,"y":{"$result":"a"}},"id":"b","name":"add","result":null}'


def test_tool_calls_numbered_anew_each_turn(spark):
    call = lambda x: '{"id":"call_0","name":"add","arguments":{"x":%d}}' % x
    # The turns are made up for the test.
    after = '{"id":"call_1","name":"add","arguments":{"x":{"$result":"call_0"}}}'
    rows = [(1, t, None, f"[{call(t)},{after}]", None) for t in (0, 2, 4)] + [(1, 4, None, f"[{call(5)}]", None)]
    rows += [(1, 1, "one", None, "call_0"), (1, 5, "five", None, "call_0"), (1, 6, "six", None, "call_0")]
    messages = spark.createDataFrame(rows, "conv_id long, turn int, content string, tool_calls string, tool_call_id string")
    got = link_tool_calls(messages, {"add": {"type": "object"}}).collect()
    assert sorted((r.call_id, r.call_turn, r.result_turn or 0, r.step) for r in got) == [
        ("call_0", 0, 1, 0), ("call_0", 2, 0, 0), ("call_0", 4, 5, 0), ("call_0", 4, 5, 0), ("call_1", 0, 0, 1), ("call_1", 2, 0, 1), ("call_1", 4, 0, 1),
    ]


def test_odd_arguments_of_tool_calls(spark):
    # Made up for the test: half a surrogate pair, several types, deep nesting, a number beyond doubles, control characters.
    deep = "[" * 5000 + "]" * 5000
    arguments = [r'{"x":"\ud800"}', '{"x":null}', '{"x":1}', deep, '{"x":1e999}', r'{"x":"\u001F\u000b"}']
    rows = [(1, k, None, json.dumps([{"id": f"c{k}", "name": "f", "arguments": a}]), None) for k, a in enumerate(arguments)]
    rows.append((1, 9, "\x1f\x0b \\u001F é", None, "c5"))
    messages = spark.createDataFrame(rows, "conv_id long, turn int, content string, tool_calls string, tool_call_id string")
    schema = {"f": {"type": "object", "properties": {"x": {"type": ["string", "null"]}}}}
    got = {r.call_id: r for r in link_tool_calls(messages, schema).collect()}
    assert [got[f"c{k}"].errors for k in range(6)] == [[], [], [".x: not of type string or null"], [".: nested too deeply"], [".: not JSON"], []]
    assert json.loads(got["c0"].exchange)["arguments"] == {"x": "\ud800"} and json.loads(got["c3"].exchange)["arguments"] == deep
    whole = {"arguments": {"x": "\x1f\x0b"}, "id": "c5", "name": "f", "result": rows[-1][2]}
    assert got["c5"].exchange == json.dumps(whole, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def test_archive_records_have_a_date_and_an_identifier_of_their_own(spark, tmp_path):
    body = "y" * 1000
    pages = spark.createDataFrame([(1, "u", body, "2024-05-06 07:08:09"), (2, "u", body, None), (2, "u", body, None), (3, "v", "z", None), (3, "v", "z", None)], "page_id long, url string, html string, at string")
    write_archive(pages, str(tmp_path / "archive"), fetched=F.col("at"))
    got = read_archive(spark, str(tmp_path / "archive")).collect()
    field = lambda r, name: re.search(rf"\r\n{name}: ([^\r]*)\r\n", r.header)[1]
    ids = [field(r, "WARC-Record-ID") for r in got]
    assert len(set(ids)) == 5 and all(re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", field(r, "WARC-Date")) for r in got)
    (revisit,) = [r for r in got if r.record_type == "revisit"]
    assert field(revisit, "WARC-Date") == "2024-05-06T07:08:09Z" and field(revisit, "WARC-Refers-To") in ids and revisit.refers_to == 2


def test_signed_tokens_take_linear_time():
    (rule,) = [r for r in RULES if r.kind == "signed_token"]
    token = "eyJ" + "a" * 20 + ".eyJ" + "b" * 20 + "." + "c" * 20  # made up for the test
    start = time.process_time()
    assert rule.spans("eyJ" * 300_000 + " " + token) == [(900_001, 900_001 + len(token))]
    assert time.process_time() - start < 5


def test_budgets_are_filled_beside_a_text_that_is_a_large_part_of_its_source(spark):
    rows = [(0, "word " * 6000, "a", 1)] + [(k, "word " * (20 + k % 60), "a", 2) for k in range(1, 280)] + [(k, "word " * 50, "b", 3) for k in range(300, 2000)]
    rows += [(2000, "word " * 700, "c", k) for k in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _id int")
    for seed in range(4):
        plan = mixing_plan(docs, seed=seed).collect()
        assert sum(r.rows for r in plan) == len(rows)
        for source in "abc":
            own = [r for r in plan if r.source == source]
            left = own[0].target - sum(r.copies * r.size * r.rows for r in own)
            least = min(r.copies for r in own)
            assert 0 <= left + 1e-6 and left < min((r.size for r in own if r.copies == least), default=1)
    mixed = Counter((r.doc_id, r._id) for r in mix_documents(docs, seed=3).collect())
    want = Counter()
    for r in plan:
        want[r.id] += r.copies * r.rows
    got = Counter()
    for (key, _), n in mixed.items():
        got[key] += n
    assert got == +want and max(mixed.values()) <= 3 and len({n for (key, _), n in mixed.items() if key == 2000}) <= 2


def test_mixing_nothing(docs):
    assert mixing_plan(docs.filter("doc_id < 0")).count() == mix_documents(docs.filter("doc_id < 0")).count() == 0
    assert mixing_plan(docs.filter("text is null")).count() == 1


def _page_texts(spark, pages: list[str], host: str = "http://a.example/") -> list[str]:
    rows = [(k, host, page) for k, page in enumerate(pages)]
    return [r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_each_layout_of_a_host_has_its_template(spark):
    one = "<body><div>Open every day</div><div class=text><p>{}</p></div>"
    two = "<body><section><p>{}</p></section><section><div>Written by our team</div></section>"
    assert _page_texts(spark, [(one if k % 5 < 3 else two).format(f"Text {k}.") for k in range(20)]) == [f"Text {k}." for k in range(20)]
    # Copies of one page are no evidence.
    assert _page_texts(spark, [one.format("Same.")] * 12) == ["Open every day\nSame."] * 12


def test_names_hide_only_what_they_name(spark):
    page = (
        "<div class='widget-content'><p>One</p></div><section id='related-work'><p>Two</p></section><div class='post sidebar'><h1>Three</h1></div>"
        "<div class='site-sidebar-left'>x</div><div id=comment-list>y</div><div class='has-sidebar'>Four</div>"
    )
    assert _page_texts(spark, [page]) == ["One\nTwo\nThree\nFour"]


def test_deep_and_wide_pages(spark):
    thread = "<div id=comments>" + "<div>" * 3000 + "reply" + "</div>" * 3000 + "<p>last reply</p></div>"
    wide = "".join(f"<p>{k}</p><ul><li>x{k}</li></ul>" for k in range(1500))
    pages = [f"<body><div>Notice to all</div><p>Text {k}</p>{thread}{'<p>more</p><pre>z</pre>' * (k % 2)}{wide if k < 2 else ''}<p>End {k}</p>" for k in range(4)]
    texts = _page_texts(spark, pages)
    assert all("reply" not in t and "Notice" not in t and t.startswith(f"Text {k}\n") and t.endswith(f"End {k}") for k, t in enumerate(texts))
    assert "\n1499\nx1499\n" in texts[0] and "\nmore\nz\n" in texts[1]


def test_unclosed_tags_take_linear_time():
    start = time.process_time()
    for piece in ("<a ", '<a ">" ', "<a x='", "<!", "<title>", "</p", "<div>", "<p></div>"):
        parse(piece * 50_000)
    assert time.process_time() - start < 20


def _largest_match(a, b) -> int:
    """Simple tree matching as defined."""
    if (a.tag, a.hidden) != (b.tag, b.hidden):
        return 0
    rows = [[0] * (len(b.children) + 1) for _ in range(len(a.children) + 1)]
    for i, x in enumerate(a.children):
        for j, y in enumerate(b.children):
            rows[i + 1][j + 1] = max(rows[i][j + 1], rows[i + 1][j], rows[i][j] + _largest_match(x, y))
    return 1 + rows[-1][-1]


def test_alignment_is_the_largest_match():
    r = random.Random(4)

    def tree(level: int) -> str:
        tag = r.choice(["div", "section", "ul"])
        return f"<{tag}>{''.join(tree(level - 1) for _ in range(r.randint(0, 4))) if level else 'x'}</{tag}>"

    for _ in range(150):
        a, b = parse(tree(3)), parse(tree(3))
        pairs = align(a, b)
        assert len(pairs) == _largest_match(a, b) and all((x.tag, x.hidden) == (y.tag, y.hidden) for x, y in pairs)


def test_two_texts_are_enough_to_reveal_an_address(spark):
    # Names and addresses are made up for the test.
    near = [f"{prose(k, 30)} Write to Brunhilde at b.k@mail.example.org today. {prose(50 + k, 30)}" for k in range(2)]
    copy = f"{prose(7, 60)} Ask Kunigunde at k.g@mail.example.org about it. {prose(8, 60)}"
    rows = [*enumerate(near), (10, copy), (11, copy.replace(copy.split()[3], "changed", 1)), (12, copy.replace(copy.split()[9], "changed", 1))]
    rows += [(k, f"{prose(k, 30)} Write to us at any time today.") for k in range(100, 300)]
    for r in find_private_data(spark.createDataFrame(rows, "doc_id int, text string")).collect():
        found = {dict(rows)[r.doc_id][s.start : s.end] for s in r.spans if s.kind == "term"}
        assert found == ({"Brunhilde"} if r.doc_id < 2 else set())


def test_many_addresses_in_one_text(spark):
    text = " ".join(f"é{k} a{k}@mail.example.org," for k in range(5_000))  # made up for the test
    start = time.time()
    (row,) = find_private_data(spark.createDataFrame([(1, text)], "doc_id int, text string")).collect()
    assert [(s.start, s.end) for s in row.spans] == [m.span() for m in re.finditer(r"a\d+@mail\.example\.org", text)]
    assert time.time() - start < 60


def test_terms_are_counted_before_they_are_exchanged(spark):
    rows = [(k, k % 50, f"{prose(k % 50, 20)} Brunhilde") for k in range(60)]
    docs = spark.createDataFrame(rows, "row long, text_key long, text string")
    near = docs.select("text_key", F.lit("b.k@mail.example.org").alias("entity"), F.col("row").alias("surroundings"), F.lit("brunhilde").alias("term"))
    terms = _revealing(near.filter("text_key < 5"), docs)
    assert not re.search(r"hashpartitioning\(term#\d+, text_key", terms._jdf.queryExecution().executedPlan().toString())
    assert terms.count() == 0  # all 50 texts hold the name, 5 the address


def test_mixing_leaves_texts_where_they_are(spark):
    docs = spark.range(40_000).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("some words "), F.repeat("id", F.lit(3))).alias("text"), F.when(F.col("id") % 3 == 0, "a").otherwise("b").alias("source")
    )
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "50k")
    try:
        mixed = mix_documents(docs)
        assert "SortMergeJoin" not in mixed._jdf.queryExecution().executedPlan().toString()
        assert mixed.count() == sum(r.copies * r.rows for r in mixing_plan(docs).collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_texts_stay_where_they_are_when_near_copies_are_dropped(spark, monkeypatch):
    """Rows 2k and 2k + 1 are taken for copies; the list of rows that stay is too long to be broadcast as ids."""
    groups = lambda rows, key: rows.select(key, (F.col("doc_id") - F.col("doc_id") % 2).alias("component_id"))
    monkeypatch.setattr(corpus_pipeline, "ngram_jaccard_join", groups)
    docs = spark.range(0, 100_000, 1, 3).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    try:
        kept = drop_near_copies(spark, docs, "")
        assert "SortMergeJoin" not in kept._jdf.queryExecution().executedPlan().toString()
        assert kept.agg(F.count("*"), F.sum("doc_id"), F.max(F.col("doc_id") % 2)).first() == (50_000, 2_499_950_000, 0)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
