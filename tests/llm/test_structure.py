"""Near copies, fingerprints, packing, archives and quotes on small made-up texts."""

import gzip
import os
import random
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from edgemeter.llm import neardup, packing, quotes, simhash, warc
from edgemeter.session import run_folder


def groups(documents):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in neardup.grouped(documents).collect()}


def test_near_copies(table, words):
    rows = [
        (9, words(0, 100)), (4, words(0, 100).upper()), (7, words(0, 90)), (8, words(0, 50)), (1, "one two"), (2, "two one"),
        (3, None), (5, " \n"), (6, "one\ttwo"), (None, words(0, 100)),
    ]
    got = groups(table(rows))
    assert got[9] == (96, 4, False) and got[4] == (96, 4, True) and got[7] == (86, 4, False) and got[8] == (46, 8, True)
    assert got[1] == (1, 1, True) and got[2] == (1, 2, True) and got[6] == (1, 1, False)
    assert got[3] == (0, 3, True) and got[5] == (0, 5, True)
    assert groups(table([])) == {}


def test_one_document_of_each_group_stays(spark, table, words):
    """Made-up rows: some were loaded twice, some lost their id, and id 5 has three texts."""
    rows = [
        (1, words(0, 100)), (1, words(0, 100)), (None, words(0, 99)), (None, words(200, 300)), (None, words(200, 300)),
        (5, words(0, 100)), (5, words(400, 500)), (5, words(400, 499)), (7, words(600, 700)), (8, None),
    ]
    left = corpus_pipeline.without_near_copies(spark, table(rows), "").collect()
    got = sorted((r.doc_id or 0, (r.text or "").split(" ")[0]) for r in left)
    assert got == [(0, "w200"), (1, "w0"), (5, "w400"), (7, "w600"), (8, "")]


def test_stages_leave_columns_of_the_user_alone(spark, words):
    """Made-up documents with columns that are called like those the stages work with."""
    names = ["_id", "_first", "row", "id", "first", "stats", "hits", "clean_text", "n_removed", "gone", "mask"]
    footer = "Made-up footer that all sites show"
    rows = [(i, f"{words(i * 100, i * 100 + 60)}\n{footer}", f"s{i}", 1, *[f"{n} {i}" for n in names]) for i in range(5)]
    docs = spark.createDataFrame([*rows, rows[2]], ["doc_id", "text", "source", "n_chars", *names])
    clean = corpus_pipeline.without_shared_lines(spark, docs, "")
    left = corpus_pipeline.without_near_copies(spark, clean, "")
    assert left.columns == docs.columns
    got = {r.doc_id: r for r in left.collect()}
    assert len(got) == left.count() == 5 and sum(footer in r.text for r in got.values()) == 1
    assert all(r[n] == f"{n} {i}" for i, r in got.items() for n in names)


def test_groups_match_brute_force(table):
    """A large group of copies around the threshold, where many members don't resemble the leader."""
    pick = random.Random(5)
    base = [f"b{i}" for i in range(60)]
    rows = []
    for i in range(150):
        own = [w if pick.random() > 0.03 * (i % 4) else f"n{pick.random()}" for w in base]
        rows.append((i, " ".join(own)))
    sets = [set(zip(*(t.split()[k:] for k in range(5)), strict=False)) for _, t in rows]
    name = list(range(150))
    for a in range(150):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((name[a], name[b]))
                name = [low if n == high else n for n in name]
    assert {i: g[1] for i, g in groups(table(rows)).items()} == dict(enumerate(name))


def test_sketch_agreement_estimates_similarity():
    pick = np.random.default_rng(3)
    items = np.unique(pick.integers(0, 1 << 63, 3000).astype(np.uint64))
    a, b = neardup.sketches([items[:2000], items[500:2500]])
    assert abs((a == b).mean() - 0.6) < 0.15
    assert (neardup.sketches([items[:1]]) < np.iinfo(np.uint64).max).all()


def test_fingerprints(spark, table, words):
    rows = [(1, words(0, 300)), (2, words(0, 290)), (3, words(500, 800)), (4, None), (5, ""), (6, words(0, 300))]
    got = {r.doc_id: list(r.f) for r in table(rows).select("doc_id", simhash.fingerprint("text").alias("f")).collect()}
    apart = lambda a, b: sum(((x ^ y) & (2**64 - 1)).bit_count() for x, y in zip(got[a], got[b], strict=True))
    assert got[1] == got[6] and got[4] == got[5] and apart(1, 2) < 50 < 90 < apart(1, 3)


def test_search_within_radius_is_complete(spark):
    pick = random.Random(1)
    signed = lambda bits: [int.from_bytes(bits.to_bytes(32, "big")[i : i + 8], "big", signed=True) for i in range(0, 32, 8)]
    base = pick.getrandbits(256)
    flipped = [sum(1 << b for b in pick.sample(range(256), n)) ^ base for n in range(12)]
    prints = spark.createDataFrame([(signed(x),) for x in flipped], "fingerprint array<long>")
    found = simhash.near(prints.limit(1), prints)
    assert sorted(r.distance for r in found.collect()) == list(range(simhash.RADIUS + 1))


def test_packing_round_trip(table, words):
    """Every token comes out once, and only power-of-two sequences are shorter than the window."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [words(0, n * 7 % 400) + ("." if n % 2 else " it's \x01 É") for n in range(60)] + [None, "", "long text, " * 4000]
    rows = packing.pack(table(list(enumerate(texts))), file, with_ids=True, block_tokens=20_000).collect()
    tokenizer = Tokenizer.from_file(file)
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = [x for r in own for x in r.ids]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_TOKEN]
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4")) and r.doc_tokens == len(ids) for r in own)
    lengths = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert lengths.get(r.sequence_id, 0) == r.offset
        lengths[r.sequence_id] = r.offset + r.length
    assert all(n == packing.WINDOW or n & (n - 1) == 0 for n in lengths.values())
    assert packing.pack(table([]), file).count() == 0


def test_named_tokens_inside_texts():
    """Made-up texts with tokens that the tokenizer knows by name."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["One.<|endoftext|>Two", "plain words", "<|startoftext|> a <|endoftext|>", "<|ENDOFTEXT|>", None, "<|endoftext"]
    tokenizer = Tokenizer.from_file(file)
    expected = [tokenizer.encode(t or "", add_special_tokens=False).ids + [packing.END_TOKEN] for t in texts]
    assert [ids.tolist() for ids in packing.encoder(file).encode(texts)] == expected
    assert 49407 in expected[0]


def test_least_squares_uses_up_a_histogram():
    uses = np.array([[2.0, 0, 1], [0, 2, 1]])
    x = packing.non_negative_least_squares(uses, np.array([10.0, 4]))
    assert (x >= 0).all() and np.allclose(uses @ x, [10, 4])


def test_archives_round_trip(spark):
    """Payloads may hold record starts and bytes that are no text; all captures are made up."""
    tricky = b"a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\nWARC/1.1\r\n\xff\x00" + b"z" * 1000
    rows = [(1, tricky), (2, tricky), (3, b"small"), (4, b"small"), (5, None), (6, b"")]
    captures = warc.with_revisits(spark.createDataFrame(rows, "id long, payload binary"), "id")
    fields = F.create_map(F.lit("id"), F.col("id").cast("string"))
    captures = captures.select(
        F.when(F.col("id") > 1, F.lit("http://a.example/\r\nx")).alias("url"), F.lit("2026-01-01T00:00:00Z").alias("date"),
        F.lit("GET / HTTP/1.1").alias("request"), F.lit("HTTP/1.1 200 OK").alias("head"), "payload", "digest", "refers_to", fields.alias("fields"),
    )
    path = run_folder(spark, "test-warc")
    warc.write_archives(captures, path)
    got = {bytes(r.metadata.payload): r for r in warc.assembled(warc.read_archives(spark, path)).collect()}
    kinds = {k: (r.response.kind, bytes(r.response.payload)) for k, r in got.items()}
    assert kinds == {
        b"id: 1\r\n": ("revisit", b""), b"id: 2\r\n": ("response", tricky), b"id: 3\r\n": ("response", b"small"),
        b"id: 4\r\n": ("response", b"small"), b"id: 5\r\n": ("response", b""), b"id: 6\r\n": ("response", b""),
    }
    assert all(r.request.head == "GET / HTTP/1.1" for r in got.values())
    assert got[b"id: 3\r\n"].response.headers["warc-target-uri"] == ["http://a.example/x"]


def test_archive_of_another_program(spark, tmp_path):
    """A made-up 1.0 archive: the metadata names the response, which names the request; one header is folded, one repeated."""
    def record(kind, name, block, *headers):
        top = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <{name}>", *headers, f"Content-Length: {len(block)}"]
        return "\r\n".join([*top, "", block, "", ""]).encode()

    http = "Content-Type: application/http"
    data = record("warcinfo", "i", "software: none") + record("request", "q", "GET / HTTP/1.1\r\n\r\n", http)
    data += record("response", "r", "HTTP/1.1 200 OK\r\n\r\nWARC/1.0 page", http, "WARC-Concurrent-To: <q>", "X-Note: a\r\n  b", "X-Note: c")
    data += record("metadata", "m", "fetched: yes", "WARC-Concurrent-To: <r>") + record("response", "z", "alone")
    for name, opened in (("a.warc", open), ("b.warc.gz", gzip.open)):
        with opened(tmp_path / name, "wb") as file:
            file.write(data)
        rows = warc.assembled(warc.read_archives(spark, str(tmp_path / name))).collect()
        got = {r.response.record_id: r for r in rows if r.response}
        assert len(rows) == 3 and bytes(got["<z>"].response.payload) == b"alone"
        assert bytes(got["<r>"].response.payload) == b"WARC/1.0 page" and got["<r>"].response.headers["x-note"] == ["a b", "c"]
        assert (got["<r>"].request.record_id, bytes(got["<r>"].metadata.payload)) == ("<q>", b"fetched: yes")


def test_quotes_become_conversations(spark):
    """A made-up mailing list."""
    mails = [
        ("l", 1, "Shall we meet?\nThanks"), ("l", 2, "Other matter\nThanks"),
        ("l", 3, "Yes.\n\nAnn wrote:\n> Shall we  MEET?\n> Thanks"), ("l", 4, "> > Shall we meet?\n> Yes.\nGood"),
        ("l", 5, None), ("m", 1, "> Shall we meet?\nNo"), (None, 1, "> Yes."), ("l", 5, None),
    ]
    rows = quotes.conversations(spark.createDataFrame(mails, "box string, n long, text string"), "box", "n").collect()
    got = {(r.box, r.n): (r.conversation, r.reply_to, r.depth, r.body) for r in rows}
    assert len(rows) == len(mails)
    assert got["l", 3] == (1, 1, 1, "Yes.") and got["l", 4] == (1, 3, 2, "Good")
    assert got["l", 2] == (2, None, 0, "Other matter\nThanks") and got["m", 1] == (1, None, 0, "No")
    assert got["l", 5] == (5, None, 0, "") and got[None, 1] == (1, None, 0, "")


def test_deeper_quotes_and_repeated_lines(spark):
    """A made-up list: message 2 is missing, and its quote leads to message 1; many messages say the same."""
    mails = [("l", 1, "Shall we meet?"), ("l", 3, "Good\n> Yes, at noon.\n> > Shall we meet?"), ("l", 4, "Fine\n> Good\n> > Yes, at noon.\n> > > Shall we meet?")]
    mails += [("m", n, "Thanks" + "\n> Thanks" * (n % 3 > 0)) for n in range(90)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = quotes.conversations(spark.createDataFrame(mails, "box string, n long, text string"), "box", "n").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    got = {(r.box, r.n): (r.conversation, r.reply_to) for r in rows}
    assert got["l", 3] == (1, 1) and got["l", 4] == (1, 3)
    assert all(got["m", n] == (n - n % 3, n - 1 if n % 3 else None) for n in range(90))


def test_quotes_with_other_line_breaks(spark):
    """Made-up paragraphs, quoted by programs that wrap them elsewhere."""
    words = [f"w{i * i % 97}" for i in range(60)]
    wrap = lambda part, width, mark="": "\n".join(mark + " ".join(part[i : i + width]) for i in range(0, len(part), width))
    mails = [
        (1, "Meet at noon\nby the old bridge?\n\nBye"), (2, wrap(words, 12)), (3, "Fine\n> Meet at\n> noon by the old\n> bridge?"),
        (4, wrap(words, 7, "> ") + "\nYes"), (5, "Part\n" + wrap(words[9:50], 8, "> ")), (6, "> old bridge noon\nNew"),
    ]
    rows = quotes.conversations(spark.createDataFrame([("l", *m) for m in mails], "box string, n long, text string"), "box", "n").collect()
    assert {r.n: r.reply_to for r in rows} == {1: None, 2: None, 3: 1, 4: 2, 5: 2, 6: None}
