import hashlib

from pyspark.sql import functions as F

from strata.llm.winnowing import GRAM, WINDOW, fingerprint_edits, likeness, winnow


def words(n, start=0):
    return " ".join(f"w{i * 7919 % 1009}" for i in range(start, start + n))


def test_minima_cover_every_window_and_take_the_rightmost_tie(spark):
    texts = [words(300), "same " * 100, "two words", words(19), words(20)]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    grams = df.select(
        F.expr("transform(split(trim(t), ' '), w -> xxhash64(w))").alias("h"), winnow(F.col("t"), 1, 5).alias("p")
    ).collect()
    for hashes, prints in grams:
        # The low thirty bits of a hash do not rank it.
        rank = [h >> 30 for h in hashes]
        width = min(5, len(rank))
        want = set()
        for i in range(len(rank) - width + 1):
            span = rank[i : i + width]
            want.add(i + max(j for j, v in enumerate(span) if v == min(span)))
        assert [p["position"] for p in prints] == sorted(want)
        assert all(p["hash"] == hashes[p["position"]] for p in prints)


def test_default_settings_choose_the_rightmost_minimum_of_every_window(spark):
    texts = [words(400), ("again and again " * 60).strip(), words(30) + " " + words(30), words(GRAM), words(GRAM + WINDOW)]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    # Hashes of two words are hashed in pairs.
    pair = "xxhash64(xxhash64(w[i]), xxhash64(w[i + 1]))"
    grams = f"transform(sequence(0, size(w) - 4), i -> xxhash64({pair}, {pair.replace('i + 1', 'i + 3').replace('w[i]', 'w[i + 2]')}))"
    for hashes, prints in df.selectExpr("t", "split(t, ' +') as w").select(F.expr(grams), winnow(F.col("t"))).collect():
        rank = [h >> 30 for h in hashes]
        width = min(WINDOW, len(rank))
        want = {max(range(i, i + width), key=lambda j: (-rank[j], j)) for i in range(len(rank) - width + 1)}
        assert [p["position"] for p in prints] == sorted(want)


def test_likeness_is_the_share_of_common_hashes(spark):
    pairs = [([1, 2, 3], [2, 3, 4, 4]), ([], []), ([1], []), ([5, 5], [5]), ([1, 2], [3])]
    df = spark.createDataFrame(pairs, "a array<long>, b array<long>")
    want = [len({*a} & {*b}) / len({*a} | {*b}) if a or b else 1.0 for a, b in pairs]
    assert [r[0] for r in df.select(likeness(F.col("a"), F.col("b"))).collect()] == want


def test_a_shared_passage_shares_a_hash(spark):
    shared = words(19, 5000)
    df = spark.createDataFrame([(words(80) + " " + shared + " " + words(40, 900),), (words(33, 2000) + " " + shared,)], "t string")
    one, two = [{p["hash"] for p in r[0]} for r in df.select(winnow(F.col("t"))).collect()]
    assert one & two


def test_edits_take_the_next_document(spark):
    rows = [(3, "abcdé"), (1, None), (10, "x"), (7, words(400)), (20, words(400, 7000)), (21, "")]
    got = {r["doc_id"]: r for r in fingerprint_edits(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    order = sorted((k, t or "") for k, t in rows)
    for i, (key, text) in enumerate(order):
        following = order[(i + 1) % len(order)][1]
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert got[key]["n_chars"] == len(text)
        assert got[key]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        marks = spark.createDataFrame([(text,)], "t string").select(winnow(F.col("t"))).first()[0]
        assert got[key]["positions"] == [m["position"] for m in marks]
        assert len(got[key]["positions"]) == len(got[key]["fingerprint"].split())
    assert got[7]["near_edited"] > 0.2 > got[7]["near_next"]
    assert got[1]["fingerprint"] == "" and got[21]["near_next"] == 1.0


def test_equal_texts_and_small_tables(spark):
    one = fingerprint_edits(spark.createDataFrame([(1, "a b c d e")], "doc_id long, text string")).collect()
    assert len(one) == 1 and one[0]["near_next"] == 1.0
    assert fingerprint_edits(spark.createDataFrame([], "doc_id long, text string")).count() == 0
