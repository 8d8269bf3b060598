"""Document quality rules: text statistics, fixed base limits and a decision list learned from labels.

Everything that touches document text is a built-in column function. The learner only reads small
tables of counts that Spark aggregates for it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from habitlake.llm.staging import read_table, stage

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 5
FEATURES = ("symbols_per_word", "marks_per_word", "upper_share", "chars_per_word", "distinct_share",
            "repeat_share", "duplicate_lines_share")
CUTS = 24
LABELLED_ROWS = 20_000
MIN_PRECISION = 0.95
MIN_COVERED = 5


@dataclass(frozen=True)
class Condition:
    """``feature >= threshold`` when ``above``, else ``feature < threshold``."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value >= F.lit(self.threshold) if self.above else value < F.lit(self.threshold)

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.above else '<'} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _covered_words(positions: Column) -> Column:
    """How many word positions the windows that start at the ascending ``positions`` cover."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-WINDOW).alias("last"))
    return F.aggregate(
        positions, start,
        lambda acc, p: F.struct((acc["n"] + F.least(F.lit(WINDOW), p - acc["last"])).alias("n"), p.alias("last")),
        lambda acc: acc["n"])


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: the whole input row as struct ``row``, then its text statistics.

    Words are runs of characters other than ASCII white space. A null or blank text has no words and only
    zeros. ``n_repeat_words`` counts the words inside any five-word window that occurs at least twice in the
    text, its first occurrence included; ``n_dup_lines`` the lines with a word that equal an earlier line.
    Columns of the input never clash with the statistics, as they stay inside ``row``.
    """
    length = lambda kept: F.length(F.regexp_replace("text", kept, ""))
    words = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).select(
        "row", "text", F.array_remove(F.split("text", SPACE), "").alias("spelled"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines")).select(
        "*", F.transform("spelled", lambda w: F.xxhash64(w)).alias("words"))
    size = F.size("words")
    counted = words.select(
        "row", "words",
        size.cast("long").alias("n_words"),
        F.length(F.array_join("spelled", "")).cast("long").alias("word_chars"),
        length(r"[^#*$%&|<>]+").cast("long").alias("n_symbols"),
        length(r"[^!?;:=+@(){}\[\]_~^\\/-]+").alias("n_marks"),
        length(r"[^\p{Lu}]+").alias("n_upper"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.array_distinct("words")).alias("n_distinct"),
        F.when(size >= WINDOW, F.transform(
            F.sequence(F.lit(0), size - WINDOW),
            lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW)]))).otherwise(
                F.array().cast("array<bigint>")).alias("windows"))
    placed = counted.withColumn("windows", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    same = lambda x, i: F.get("windows", i)["h"] == x["h"]
    repeated = placed.withColumn("windows", F.array_sort(F.transform(
        F.filter("windows", lambda x, i: F.coalesce(same(x, i - 1), F.lit(False))
                 | F.coalesce(same(x, i + 1), F.lit(False))),
        lambda x: x["i"])))
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole)), F.lit(0.0))
    return repeated.withColumn(
        "n_repeat_words", F.coalesce(_covered_words(F.col("windows")), F.lit(0).cast("long"))).select(
        "row", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        share("n_symbols", "n_words").alias("symbols_per_word"),
        share("n_marks", "n_words").alias("marks_per_word"),
        share("n_upper", "word_chars").alias("upper_share"),
        share("word_chars", "n_words").alias("chars_per_word"),
        share("n_distinct", "n_words").alias("distinct_share"),
        share("n_repeat_words", "n_words").alias("repeat_share"),
        share("n_dup_lines", "n_lines").alias("duplicate_lines_share"))


def base_failed() -> Column:
    """Too short, or more than a fifth of the words lie in repeated five-word windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def labelled_statistics(docs: DataFrame, labels: DataFrame, max_rows: int = LABELLED_ROWS) -> DataFrame:
    """Statistics of at most ``max_rows`` labelled documents, with ``bad`` (quality 0) and ``grow``.

    Documents that fail the base limits are left out: the learned rules are for what those limits let through.
    The rows are those with the smallest hashes of their ids, so the choice is random but repeatable. ``grow``
    marks the two thirds that rules are grown on; the rest prunes them. Labels other than 0 and 1 don't count.
    """
    chosen = (labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return stage(with_statistics(texts).select(
        (F.col("row.quality") == 0).alias("bad"), (F.pmod(F.xxhash64("row.doc_id", F.lit("grow")), F.lit(3)) != 0)
        .alias("grow"), base_failed().alias("base_failed"), *FEATURES), "labelled-statistics").filter("not base_failed")


def _thresholds(rows: DataFrame) -> dict[str, list[float]]:
    """Cut points per feature: the quantiles of all rows and those of the bad rows."""
    points = [(k + 1) / (CUTS + 1) for k in range(CUTS)]
    found = rows.agg(*[F.percentile_approx(f, points, 1000).alias(f) for f in FEATURES], *[
        F.percentile_approx(F.when(F.col("bad"), F.col(f)), points, 1000).alias(f"bad_{f}") for f in FEATURES]).first()
    return {f: sorted({*(found[f] or []), *(found[f"bad_{f}"] or [])}) for f in FEATURES}


def _counts_by_interval(rows: DataFrame, cuts: dict[str, list[float]]) -> dict[str, list[tuple[int, int]]]:
    """For each feature, (bad, good) rows in each interval between its cut points, from one aggregate."""
    out = {f: [(0, 0)] * (len(cuts[f]) + 1) for f in cuts}
    for r in rows.select("bad", F.posexplode("intervals").alias("f", "k")).groupBy("f", "k").agg(
            F.count_if("bad").alias("b"), F.count_if(~F.col("bad")).alias("g")).collect():
        out[FEATURES[r["f"]]][r["k"]] = (r["b"], r["g"])
    return out


def _best_condition(counts: dict[str, list[tuple[int, int]]], cuts: dict[str, list[float]]) -> Condition | None:
    """The threshold with the largest gain: bad rows kept, times how much purer they lie."""
    from math import log2

    best, found = 0.0, None
    for f, each in counts.items():
        bad, good = sum(b for b, _ in each), sum(g for _, g in each)
        if not bad or not good:
            return None
        below_b = below_g = 0
        for k, cut in enumerate(cuts[f]):
            below_b, below_g = below_b + each[k][0], below_g + each[k][1]
            for above, b, g in ((True, bad - below_b, good - below_g), (False, below_b, below_g)):
                gain = b * (log2(b / (b + g)) - log2(bad / (bad + good))) if b else 0.0
                if gain > best * (1 + 1e-9):
                    best, found = gain, Condition(f, above, cut)
    return found


def _all_of(rule: Rule) -> Column:
    out = F.lit(True)
    for c in rule:
        out = out & c.column()
    return out


def learn_rules(rows: DataFrame, max_rules: int = 12, max_conditions: int = 4) -> list[Rule]:
    """Learn an ordered list of rules that reject bad documents, by sequential covering.

    Each rule is grown by adding the threshold with the best gain until it covers no good row, then cut back to
    the prefix that is best on the rows held back. It joins the list if it covers at least ``MIN_COVERED`` bad rows
    and ``MIN_PRECISION`` of what it covers is bad; then the rows it covers leave. With no labels, or labels of one
    kind only, the list is empty and rejects nothing.
    """
    cuts, rules = _thresholds(rows), []
    interval = lambda f: F.size(F.filter(F.array(*map(F.lit, cuts[f])), lambda cut: cut <= F.col(f)))
    rows = stage(rows.coalesce(4).withColumn("intervals", F.array(*map(interval, FEATURES))), "labelled-intervals")
    while len(rules) < max_rules:
        rule: Rule = ()
        growing = rows.filter("grow")
        while len(rule) < max_conditions:
            found = _best_condition(_counts_by_interval(growing, cuts), cuts)
            if found is None or found in rule:
                break
            rule, growing = (*rule, found), growing.filter(found.column())
        if not rule:
            break
        heads = [rule[: k + 1] for k in range(len(rule))]
        seen = rows.agg(*[F.count_if(_all_of(h) & side & kind).alias(f"{name}{k}") for k, h in enumerate(heads)
                          for name, side, kind in (("b", ~F.col("grow"), F.col("bad")), ("g", ~F.col("grow"), ~F.col("bad")),
                                                   ("all_b", F.lit(True), F.col("bad")), ("all_g", F.lit(True), ~F.col("bad")))
                          ]).first()
        worth = lambda k: (seen[f"b{k}"] - seen[f"g{k}"]) / max(1, seen[f"b{k}"] + seen[f"g{k}"])
        k = max(range(len(heads)), key=lambda k: (worth(k), seen[f"b{k}"], -k))
        covered, wrong = seen[f"all_b{k}"], seen[f"all_g{k}"]
        if covered < MIN_COVERED or covered < MIN_PRECISION * (covered + wrong):
            break
        rules.append(heads[k])
        rows = rows.filter(~_all_of(heads[k]))
    return rules


def rejected_by(rules: list[Rule]) -> Column:
    """The number, from 1, of the first rule that rejects the document; 0 if none does."""
    out = F.lit(0)
    for k in range(len(rules), 0, -1):
        out = F.when(_all_of(rules[k - 1]), F.lit(k)).otherwise(out)
    return out


def judge(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """``with_statistics`` plus ``base_failed``, ``rule`` (see ``rejected_by``) and ``kept``."""
    return (with_statistics(docs).withColumn("base_failed", base_failed())
            .withColumn("rule", rejected_by(rules)).withColumn("kept", ~F.col("base_failed") & (F.col("rule") == 0)))


def learned_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> list[Rule]:
    """Rules learned from the labels stored in ``data_dir`` and the texts of ``docs``."""
    return learn_rules(labelled_statistics(docs, read_table(spark, data_dir, "labels")))


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that pass the base limits and every learned rule, with their own columns only."""
    judged = judge(docs, learned_rules(spark, docs, data_dir))
    # Spark moves a filter below plain projections and would then compute the statistics anew for each word.
    return judged.select("row", F.inline_outer(F.array(F.struct("kept")))).filter("kept").select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statistics and the verdict on every stored document."""
    docs = read_table(spark, data_dir, "documents")
    return judge(docs, learned_rules(spark, docs, data_dir)).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "rule")
