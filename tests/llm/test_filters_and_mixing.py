"""Classifiers by held-out accuracy, counts and shares against plain Python."""

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm import language, mixing, outliers, quality, toxicity
from tidemark.llm.common import in_share


def _measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = Counter(zip(words, words[1:], words[2:], strict=False))
    covered = {i + k for i, run in enumerate(zip(words, words[1:], words[2:], strict=False)) if runs[run] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_measures_equal_plain_python(docs, odd_docs):
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    for table in (docs, odd_docs):
        texts = {r.doc_id: r.text for r in table.select("doc_id", "text").collect()}
        for row in outliers.document_measures(table).collect():
            assert tuple(row[c] for c in columns) == _measures(texts[row.doc_id])


def test_rules_keep_good_documents_and_reject_junk(docs, labels):
    found = outliers.rule_filter(docs).where("not base_failed").join(labels, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    share = dict(found)
    assert share[1] > 0.98 and share[0] < 0.1


def test_held_out_accuracy(docs, labels):
    right = F.avg((F.col("predicted") == F.col("truth")).cast("int"))
    held = in_share(F.col("doc_id"), 3, 1)
    for found, column in ((quality.quality_scores(docs, labels, held), "quality"), (toxicity.toxicity_scores(docs, labels, held), "toxic")):
        judged = found.join(labels.withColumnRenamed(column, "truth"), "doc_id").where("held_out")
        assert judged.agg(right).first()[0] > 0.93
    named = language.languages(docs, in_share(F.col("doc_id"), 4, 2)).join(docs.select("doc_id", "lang"), "doc_id").where("held_out")
    assert named.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_likelihoods_equal_plain_sums():
    # Made up: letters of several scripts, and a text longer than what is handled at a time.
    texts = ["Ab, c", "", "éü", "привет мир 12", "你好", "xyz " * 50_000]
    table = np.random.default_rng(4).normal(size=(1 << language.HASH_BITS, 3))

    def bucket(gram):
        code = len(gram)
        for letter in gram:
            code = (code + ord(letter)) * 0x9E3779B97F4A7C15 % (1 << 64)
        return code >> 64 - language.HASH_BITS

    for text, found in zip(texts, language.log_likelihoods(texts, table), strict=True):
        plain = f" {re.sub('[^a-z]', lambda m: m[0] if ord(m[0]) > 127 else ' ', text.lower())} "
        grams = [plain[i : i + n] for n in (1, 2, 3) for i in range(len(plain) - n + 1)]
        assert np.allclose(found, sum((table[bucket(gram)] for gram in grams), np.zeros(3)))


def test_distances_follow_the_language_less_as_groups_grow(spark):
    rng = np.random.default_rng(6)
    rows = [("big", 0.0, 2000), ("other", 3.0, 2000), ("single", 9.0, 1)]
    points = [(name, "l", (centre + rng.normal(size=2)).tolist(), True) for name, centre, n in rows for _ in range(n)]
    points += [("big", "l", [0.0, 0.0], False), ("other", "l", [3.0, 3.0], False), ("unused", "l", [1.5, 1.5], False), ("alone", "m", [1.0, 1.0], False)]
    found = outliers.robust_distances(spark.createDataFrame(points, "group string, language string, x array<double>, used boolean"), 2)
    unused = {row.group: row.distance for row in found.where("not used").collect()}
    # Large groups lie around their own centre, a group without documents around that of the language.
    assert unused["big"] < 0.1 and unused["other"] < 0.1 and unused["unused"] < 0.5 and unused["alone"] is None
    judged = found.where("used").groupBy("group").agg(F.avg((F.col("distance") < 9.21).cast("int"))).collect()
    assert all(abs(share - 0.99) < 0.03 for group, share in judged if group in ("big", "other")) and dict(judged)["single"] == 0


def test_rare_toxic_terms_count_however_many_terms_are_common(spark):
    # Made up: "grubble" is rarer than all other words, but only toxic texts have it.
    rows = [(" ".join(f"w{n}" for n in range(300)) + (" grubble" if i < 5 else ""), int(i < 20)) for i in range(60)]
    assert set(toxicity.vocabulary(spark.createDataFrame(rows, "text string, label int"), size=20)) == {"grubble", "grub-", "grubb-", "grubbl-"}


def test_toxic_sentence_is_located(spark):
    # Made up: "grubble" stands for an offence.
    rows = [(i, f"Fine words here. You are a {'grubble' if i % 2 else 'friend'} today! More text.") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = toxicity.toxicity_scores(docs, docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic")), F.col("doc_id") >= 50).collect()
    assert all((r.predicted == r.doc_id % 2) and all("grubble" in s.sentence for s in r.sentences) for r in found)


def test_targets_fill_up_small_sources(spark):
    sources = spark.createDataFrame([("a", 100), ("b", 1000), ("c", 10), (None, 50)], "source string, source_size long")
    found = {r.source: r.target for r in mixing.targets(sources, (3, 1, 2), 1.5, 2).collect()}
    # 1740 words: a, c and null stop at twice their size; b takes the rest.
    assert found == {"a": 200, "b": 1420, "c": 20, None: 100}


def test_mix_meets_targets_and_repeats(docs):
    size = F.size(outliers.words_of(F.col("text")))
    found = mixing.mix_sources(docs, size, F.lit(1.0))
    rows = found.collect()
    assert len(rows) == docs.count() and all(0 <= r.taken <= 2 * r["size"] for r in rows)
    taken = Counter()
    for row in rows:
        taken[row.source_size, row.target] += row.taken
    assert all(abs(words - target) <= 1 for (_, target), words in taken.items())
    assert sorted(rows) == sorted(mixing.mix_sources(docs.repartition(5), size, F.lit(1.0)).collect())


def test_better_documents_are_drawn_more(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"))
    found = mixing.mix_sources(docs, F.lit(10), F.when(F.col("doc_id") % 2 == 0, 3.0).otherwise(1.0), budget=0.25)
    share = found.agg(F.sum(F.when(F.col("doc_id") % 2 == 0, F.col("taken"))) / F.sum("taken")).first()[0]
    assert 0.66 < share < 0.8


def test_odd_input(odd_docs):
    labels = odd_docs.select("doc_id", (F.col("doc_id") % 2).alias("quality"), F.lit(None).cast("int").alias("toxic"))
    for table in (odd_docs, odd_docs.limit(0)):
        for found in (
            quality.quality_scores(table, labels, F.lit(False)),
            toxicity.toxicity_scores(table, labels, F.lit(False)),
            language.languages(table, F.lit(False)),
            outliers.rule_filter(table),
            mixing.mix_sources(table, F.length("text"), F.lit(None)),
        ):
            assert found.count() == table.count()
    named = {r.doc_id: r.lang_pred for r in language.languages(odd_docs, F.lit(False)).collect()}
    assert named[0] == named[1] == named[2] == "und"
