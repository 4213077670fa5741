"""Rule-based quality filter: robust multivariate outliers among document statistics.

Everything here is DataFrame functions. Simple rules reject texts that are too short or repeat themselves.
The other documents of one language and source form a group, whose centre and covariance are estimated by
the minimum covariance determinant: start from medians and quartiles, take the documents nearest to the
centre, estimate again from those, and repeat; no step can raise the determinant. Each estimate is drawn towards that
of the whole language, the more so the smaller the group. Documents far from the centre by Mahalanobis distance are
rejected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import saved

SPACE = r"[\x20\x09-\x0D]+"
_SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 50
FEATURES = ("log_words", "word_length", "symbols", "repeated_lines", "repeated_words")
# Share of a group that an estimate is built on, and the factor that makes its covariance that of the whole
# group if the group is normal (chi-square, five degrees of freedom).
CORE, WIDEN = 0.75, 1.42
STEPS = 3
# A squared distance that one normal document in ten million exceeds.
CUTOFF = 41.0
# Standard deviation granted to every statistic: in many groups most documents share one value.
TOLERANCE = 0.25
# A group's estimate and that of its language count alike when the group has so many documents. The more it has, the
# more its own counts; there is no size at which the rule changes.
PRIOR = 100


def words_of(text: Column) -> Column:
    """The words of a text: runs of characters other than space and ``\\t\\n\\v\\f\\r``."""
    return F.array_remove(F.split(text, SPACE), "")


def _repeated_words(runs: Column, bits: Column) -> Column:
    """How many words lie in runs of three that occur twice or more.

    ``runs`` has a number for each run, in ascending order: its hash and, in the last ``bits`` bits, its place.
    """
    same = lambda i: F.call_function("shiftrightunsigned", F.get(runs, i).bitwiseXOR(F.get(runs, i + 1)), bits) == 0
    pairs = F.filter(F.sequence(F.lit(0), F.greatest(F.size(runs) - 2, F.lit(0))), same)
    both = F.flatten(F.transform(pairs, lambda i: F.array(F.get(runs, i), F.get(runs, i + 1))))
    places = F.sort_array(F.array_distinct(F.transform(both, lambda x: x - F.call_function("shiftleft", F.call_function("shiftright", x, bits), bits))))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).cast("long").alias("at"))
    add = lambda a, i: F.struct((a["n"] + F.least(F.lit(3).cast("long"), i - a["at"])).alias("n"), i.alias("at"))
    return F.aggregate(places, start, add, lambda a: a["n"])


def document_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: dict[str, str] | None = None) -> DataFrame:
    """Counts per document that rules judge by; a null text has none of anything.

    Columns: ``doc_id``, those of ``keep`` (new name to old), ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_lines`` (lines with a word), ``n_dup_lines`` (of those, equal to an earlier one) and
    ``n_repeat_words`` (words in runs of three words that the text holds twice or more).
    """
    kept = [F.col(old).alias(new) for new, old in (keep or {}).items()]
    rest = 1 << 30
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    docs = docs.select(F.col(id_col).alias("doc_id"), *kept, text.alias("text"))
    names = ["doc_id", *(keep or {})]
    docs = docs.select(
        *names,
        words_of(F.col("text")).alias("words"),
        (F.length("text") - F.length(F.regexp_replace("text", f"{_SYMBOLS}+", ""))).cast("long").alias("n_symbols"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    docs = docs.select(
        *names,
        "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.concat_ws("", "words")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.slice(
            F.arrays_zip(F.col("words").alias("a"), F.slice("words", 2, rest).alias("b"), F.slice("words", 3, rest).alias("c")),
            F.lit(1),
            F.greatest(F.size("words") - 2, F.lit(0)),
        ).alias("thirds"),
        F.length(F.bin(F.size("words"))).alias("bits"),
    )
    # The place takes as many bits as the text needs, the hash all others: one sorted array of plain numbers.
    run = lambda w, i: F.call_function("shiftleft", F.xxhash64(w["a"], w["b"], w["c"]), F.col("bits")).bitwiseOR(i.cast("long"))
    docs = docs.withColumn("runs", F.sort_array(F.transform("thirds", run))).drop("thirds")
    return docs.withColumn("n_repeat_words", _repeated_words(F.col("runs"), F.col("bits"))).drop("runs", "bits")


def _distance(size: int) -> Column:
    """Squared Mahalanobis distance of ``x`` from ``centre``, by the Cholesky factor in ``factor``."""
    steps = []
    for i in range(size):
        left = F.col("x")[i] - F.col("centre")[i]
        for j in range(i):
            left = left - F.col("factor")[i * size + j] * steps[j]
        steps.append(left / F.col("factor")[i * size + i])
    return reduce(lambda a, b: a + b, (s * s for s in steps))


def _cholesky(groups: DataFrame, size: int) -> DataFrame:
    """Add ``factor``, the Cholesky factor of the covariance whose entries are the columns ``s_i_j``."""
    for i in range(size):
        for j in range(i + 1):
            value = F.col(f"s_{j}_{i}")
            for k in range(j):
                value = value - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            groups = groups.withColumn(f"l_{i}_{j}", F.sqrt(F.greatest(value, F.lit(1e-9))) if i == j else value / F.col(f"l_{j}_{j}"))
    cells = [F.col(f"l_{i}_{j}") if j <= i else F.lit(0.0) for i in range(size) for j in range(size)]
    return groups.select("group", "centre", F.array(*cells).alias("factor"))


def _blend(own: Column, whole: Column) -> Column:
    """A value of a group of ``n`` documents, drawn towards that of its language."""
    return (F.col("n") * own + PRIOR * whole) / (F.col("n") + PRIOR)


def robust_distances(rows: DataFrame, size: int) -> DataFrame:
    """Each row's squared distance from its group's core: ``rows`` has ``group``, ``language``, ``x`` (an array) and ``used``.

    Rows that aren't ``used`` get a distance but don't shape the estimate. A group without used rows has its
    language's estimate; the distance is null if the language has none either.
    """
    x, pairs = [F.col("x")[i] for i in range(size)], [(i, j) for i in range(size) for j in range(i, size)]
    used, all_groups = rows.where("used"), saved(rows.groupBy("group", "language").agg(F.count_if("used").alias("n")))
    quartiles = lambda by, name: used.groupBy(by).agg(*(F.percentile_approx(x[i], [0.25, 0.5, 0.75], 1000).alias(f"{name}_{i}") for i in range(size)))
    start = all_groups.join(quartiles("language", "p"), "language").join(quartiles("group", "q"), "group", "left")
    middle = lambda name, i: F.col(f"{name}_{i}")[1]
    spread = lambda name, i: F.pow((F.col(f"{name}_{i}")[2] - F.col(f"{name}_{i}")[0]) / 1.35, 2) + TOLERANCE**2
    drawn = lambda value, i: _blend(F.coalesce(value("q", i), value("p", i)), value("p", i))
    cells = [F.sqrt(drawn(spread, i)) if i == j else F.lit(0.0) for i in range(size) for j in range(size)]
    groups = start.select("group", F.array(*(drawn(middle, i) for i in range(size))).alias("centre"), F.array(*cells).alias("factor"))
    for _ in range(STEPS):
        near = used.join(saved(groups), "group").select("group", "language", "x", _distance(size).alias("d"))
        edge = lambda by: near.groupBy(by).agg(F.percentile_approx("d", CORE, 1000).alias(f"{by}_edge"))
        edges = all_groups.join(edge("language"), "language").join(edge("group"), "group")
        edges = edges.select("group", _blend(F.col("group_edge"), F.col("language_edge")).alias("edge"))
        core = near.join(edges, "group").where("d <= edge")
        means = [F.avg(x[i]).alias(f"m_{i}") for i in range(size)]
        found = saved(core.groupBy("group", "language").agg(F.count("*").alias("n"), *means, *(F.covar_pop(x[i], x[j]).alias(f"c_{i}_{j}") for i, j in pairs)))
        # Means and covariances of a language's whole core follow from those of its groups.
        mean = lambda value: F.sum(F.col("n") * value) / F.sum("n")
        moments = [mean(F.col(f"c_{i}_{j}") + F.col(f"m_{i}") * F.col(f"m_{j}")) - mean(F.col(f"m_{i}")) * mean(F.col(f"m_{j}")) for i, j in pairs]
        whole = found.groupBy("language").agg(
            *(mean(F.col(f"m_{i}")).alias(f"whole_m_{i}") for i in range(size)),
            *(moment.alias(f"whole_c_{i}_{j}") for moment, (i, j) in zip(moments, pairs, strict=True)),
        )
        both = all_groups.select("group", "language").join(whole, "language").join(found.drop("language"), "group", "left").fillna(0, ["n"])
        drawn_to = lambda name: _blend(F.coalesce(name, F.lit(0.0)), F.col(f"whole_{name}"))
        cells = [(WIDEN * drawn_to(f"c_{i}_{j}") + (TOLERANCE**2 if i == j else 0.0)).alias(f"s_{i}_{j}") for i, j in pairs]
        groups = _cholesky(both.select("group", F.array(*(drawn_to(f"m_{i}") for i in range(size))).alias("centre"), *cells), size)
    return rows.join(saved(groups), "group", "left").withColumn("distance", _distance(size)).drop("centre", "factor")


def rule_filter(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source"
) -> DataFrame:
    """Judge every document: its counts, ``base_failed`` (a simple rule rejects it) and ``kept``.

    The simple rules are fewer than :data:`MIN_WORDS` words, or more than half of the words in repeated runs;
    null and empty texts fail them. Null languages and sources are groups like any other. Repeated rows
    each get a row and each count.
    """
    measures = saved(document_measures(docs, id_col, text_col, {"lang": lang_col, "source": source_col}))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    statistics = (
        F.log1p("n_words"),
        F.log1p(share("word_chars", "n_words")),
        F.log(share("n_symbols", "word_chars") + 0.02),
        F.log(share("n_dup_lines", "n_lines") + 0.2),
        F.log(share("n_repeat_words", "n_words") + 0.2),
    )
    rows = measures.withColumn("base_failed", failed).withColumn("used", ~failed).withColumn("x", F.array(*statistics))
    number = lambda *names: F.xxhash64(F.to_json(F.struct(*names)))
    rows = saved(rows.withColumns({"group": number("lang", "source"), "language": number("lang")}))
    judged = robust_distances(rows, len(statistics))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("distance") <= CUTOFF)).alias("kept"), "distance",
    )
