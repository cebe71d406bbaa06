"""Decontamination, quality, toxicity, secrets and shared lines on small made-up texts."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from edgemeter.llm import boilerplate, decontamination, quality, secrets, toxicity


def contamination(documents, benchmark, **options):
    hits = F.col("hits")
    found = decontamination.with_hits(documents, benchmark, **options)
    columns = [decontamination.hit_words(hits).alias("hit"), hits["items"].alias("items"), decontamination.is_contaminated(hits).alias("bad")]
    clean = decontamination.without_hits("text", "hits").alias("clean")
    return {r.doc_id: r for r in found.select("doc_id", hits["n_words"].alias("n"), *columns, clean).collect()}


@pytest.mark.parametrize("limit", [decontamination.MAX_BENCHMARK_BYTES, 60])
def test_benchmark_windows(spark, table, words, limit):
    """Blocks of a large benchmark give what one block gives."""
    items = [("b", words(0, 20)), ("a", words(5, 25)), ("short", "Lone, PAIR"), (None, words(100, 113)), ("none", None), ("empty", "..")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    rows = [
        (1, f"x {words(0, 13)} y"), (2, words(0, 12)), (3, f"{words(3, 22)} " + "z " * 400), (4, "a LONE pair!"),
        (5, None), (6, ""), (7, f"é {words(100, 113)}"), (8, f"x {words(0, 13)} y"),
    ]
    got = contamination(table(rows), benchmark, max_benchmark_bytes=limit)
    assert [(got[i].n, got[i].hit, got[i].items, got[i].bad) for i in range(1, 9)] == [
        (15, 13, ["b"], True), (12, 0, [], False), (419, 19, ["a", "b"], False), (3, 2, ["short"], True),
        (0, 0, [], False), (0, 0, [], False), (14, 13, [], True), (15, 13, ["b"], True),
    ]
    assert got[1].clean == "x  y" and got[4].clean == "a !" and got[5].clean is None


def test_no_benchmark(spark, table):
    empty = spark.createDataFrame([], "item_id string, text string")
    assert contamination(table([(1, "a b")]), empty)[1].hit == 0
    assert contamination(table([]), empty) == {}


def test_quality_rules_learn_and_survive_odd_rows(spark, table):
    """Made-up text: shouting is junk, prose is good."""
    rows = [(i, ("LOUD!! " if i % 2 else "quiet word ") * (5 + i % 7)) for i in range(200)] + [(900, None), (901, "")]
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(200)] + [(900, None)], "doc_id long, quality int")
    model = quality.train(table(rows), labels)
    scored = table(rows).select("doc_id", model.score(quality.statistics("text")).alias("s"))
    got = {r.doc_id: r.s for r in scored.collect()}
    assert all((got[i] > 0.5) == (i % 2 == 0) for i in range(200))
    assert got[900] == got[901] and 0 <= got[900] <= 1
    constant = quality.train(table(rows), labels.where("quality = 1"))
    assert constant.rules == () and constant.intercept > 5


def test_tree_paths_are_distinct_conjunctions():
    x = np.array([[i % 2, i // 50] for i in range(100)], float)
    y = x[:, 0] * x[:, 1]
    paths = quality.tree_paths(x, y, trees=20, depth=2, seed=1)
    assert ((0, ">", 0.5), (1, ">", 0.5)) in paths and len(paths) == len(set(paths))
    assert quality.tree_paths(x, x[:, 0] * 0, trees=3, depth=2, seed=1) == []


def test_lasso_keeps_the_rule_that_matters():
    flags = np.random.default_rng(2).integers(0, 2, (400, 6)).astype(float)
    w = quality.fit_lasso(flags, flags[:, 3], 0.01)
    assert w[3] > 3 and np.abs(np.delete(w[:-1], 3)).max() < 0.05


def test_chain_uses_earlier_categories(spark, table):
    """Made-up labels: the second category follows from words of the first and one of its own."""
    rows = [(i, f"{'rude' if i % 2 else 'kind'} {'loud' if i % 3 else 'calm'} text") for i in range(120)] + [(500, None)]
    labels = spark.createDataFrame([(i, i % 2, int(i % 2 and i % 3 > 0)) for i in range(120)], "doc_id long, rude int, attack int")
    chain = toxicity.train(table(rows), labels, ["rude", "attack"])
    got = {r.doc_id: r.p for r in table(rows).select("doc_id", chain.probabilities("text").alias("p")).collect()}
    assert all((got[i][0] > 0.5, got[i][1] > 0.5) == (i % 2 == 1, i % 2 == 1 and i % 3 > 0) for i in range(120))
    assert len(got[500]) == 2 and len(chain.weights[1]) == len(chain.weights[0]) + 1


def test_threshold_balances_misses_and_false_alarms():
    y = np.array([1, 1, 1, 0, 0, 0])
    assert toxicity.best_threshold(np.array([0.9, 0.6, 0.32, 0.28, 0.1, 0.0]), y) == 0.3
    assert toxicity.best_threshold(np.array([0.9, 0.8, 0.7, 0.1, 0.1, 0.0]), y) == 0.5
    assert toxicity.best_threshold(np.zeros(6), np.zeros(6)) == 0.5


def test_logistic_fit_without_features():
    w = toxicity.fit_logistic(np.zeros((8, 0)), np.array([1.0] * 6 + [0.0] * 2))
    assert abs(toxicity.apply_logistic(np.zeros((1, 0)), w)[0] - 0.75) < 0.01


def test_secret_spans(table):
    """All credentials here are made up."""
    key, digits = "AKIA" + "Z" * 16, "0123456789abcdef" * 2
    rows = [(1, f"é token = 'abc123' {key} {digits}"), (2, "Password: changeme"), (3, "passphrase is tR7#kq!9zW"), (4, None), (5, "pwd: aaaaaaaaaa")]
    spans = secrets.secret_spans("text")
    got = {r.doc_id: r for r in table(rows).withColumn("s", spans).select("doc_id", secrets.listed(F.col("s")).alias("l"), secrets.redacted("text", "s").alias("r")).collect()}
    assert got[1].l == "assign:2:17,access:19:39,hex:40:72" and got[1].r == "é [secret]' [secret] [secret]"
    assert got[2].l == "assign:0:18" and got[3].l == "guess:14:24"
    assert got[4].l == got[5].l == ""


@pytest.mark.parametrize("name", ["DB_PASSWORD=", 'client_secret: "', 'userPassword = "', "PGPASS=", "SECRET_KEY=", "my-token2: "])
def test_names_that_end_in_a_credential_name(name):
    """The value is made up."""
    assert [s[:3] for s in secrets.find_spans(f"{name}tR7#kq!9zW")] == [("guess", len(name), len(name) + 10)]


def test_words_that_only_end_like_a_credential_name():
    assert secrets.find_spans("The compass is wonderful, the bypass: unfinished, my passage is comfortable") == []


def test_ordinary_words_and_references_are_no_secrets(table):
    """Made-up texts; the words are learned from the first ones, the password is not real."""
    rows = [(i, "An incorrect answer needs persistence") for i in range(3)]
    rows += [(3, "The password is incorrect"), (4, "The secret is persistence"), (5, "password=${DB_PASSWORD}"), (6, 'token = os.environ["A_TOKEN"]'), (7, "The password is tR7#kq!9zW")]
    documents = table(rows)
    spans = documents.select("doc_id", secrets.listed(secrets.secret_spans("text", secrets.common_words(documents))).alias("l"))
    assert {r.doc_id: r.l for r in spans.collect() if r.l} == {6: "assign:0:18", 7: "guess:16:26"}
    assert secrets.common_words(table([])).keys() == set(secrets.WORDS)


def test_guess_costs_order():
    costs = [secrets.guess_cost(x) for x in ("aaaaaaaaaa", "qwertyuiop", "Password1999", "tR7#kq!9zW")]
    assert max(costs[:3]) < secrets.MIN_COST < costs[3]
    assert secrets.guess_cost("") == 0


def test_lines_of_many_sites_stay_once(spark):
    common, rare = "Made-up footer of many sites", "A line that two sites have"
    rows = [(i, f"s{i % 4}", f"own text of number {i}\n{common.upper() if i == 2 else common}\n{rare if i < 2 else ''}") for i in range(8)]
    rows += [(20, None, common), (21, "s1", None), (22, "s2", "")]
    got = {r.doc_id: r for r in boilerplate.without_boilerplate(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()}
    assert got[0].clean_text == rows[0][2] and got[0].n_removed == 0
    assert got[1].clean_text == f"own text of number 1\n{rare}" and got[2].clean_text == "own text of number 2\n"
    assert (got[20].clean_text, got[21].clean_text, got[22].clean_text) == ("", None, "")
    assert got.keys() == {r[0] for r in rows}


def test_repeated_rows_lose_only_shared_lines(spark):
    """Made-up pages; the last one is there twice."""
    common = "Made-up banner of many sites"
    rows = [(i, f"s{i}", f"{common}\nown text of number {i}\n{common}\nmore text of number {i}") for i in range(4)]
    found = boilerplate.without_boilerplate(spark.createDataFrame(rows + rows[3:], "doc_id long, source string, text string"))
    got = [(r.clean_text, r.n_removed) for r in found.where("doc_id = 3").collect()]
    assert got == [("own text of number 3\nmore text of number 3", 2)] * 2


def test_long_passages_of_two_sites_stay_once(spark, words):
    """A line of more than 50 words needs two sites, one of 50 words three."""
    rows = [(i, f"s{i // 2}", f"own text of number {i}\n{words(0, 51)}\n{words(100, 150)}") for i in range(1, 3)]
    rows += [(i, "s7", words(200, 260)) for i in range(5, 7)]
    got = {r.doc_id: r for r in boilerplate.without_boilerplate(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()}
    assert got[1].n_removed == got[5].n_removed == got[6].n_removed == 0
    assert (got[2].clean_text, got[2].n_removed) == (f"own text of number 2\n{words(100, 150)}", 1)
