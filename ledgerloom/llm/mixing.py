"""Mix sources, languages and topics to target token weights by sampling documents.

Iterative proportional fitting rakes the token totals of every (source,
language, topic) cell until each margin has its target shares of a token
budget.  A cell that has fewer tokens than its part is kept whole, and the
others make up for what it lacks.  A cell's probability is its part of the budget
per token; each document is then drawn by a hash of its id, so the same
documents are drawn on every run and repeated rows share their fate.

Margins may be any columns.  A NULL value counts as an empty string.  Texts
without words weigh nothing and follow their cell.  An empty table gives an
empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerloom.llm.words import text_or_empty
from ledgerloom.operators.lineage import stored
from ledgerloom.plans.common import read_table

#: What is wanted of each margin: shares by value, which sum to 1, or an exponent on the natural shares.  With an exponent below 1
#: small values of the column gain weight, and 1 keeps the shares.
Targets = dict[str, float | dict[str, float]]
TEMPERED: Targets = {"source": 0.7, "lang": 0.7, "topic": 1.0}
#: Share of all tokens to keep.
BUDGET = 0.7
#: Targets that contradict each other leave every cell at least this part of an even draw.
LEAST = 0.1
TOLERANCE = 0.001
PASSES = 4  # over all margins between two convergence checks
MAX_CHECKS = 10
SEED = 17


def text_form(text: Column) -> Column:
    """A coarse topic from the form of a text: table, symbols, capitals or prose."""
    t = text_or_empty(text)
    size = F.length(t)
    gone = lambda chars: size - F.length(F.translate(t, chars, ""))
    return (F.when(gone("|") * 20 > size, "table").when(gone("#*$%&<>") * 20 > size, "symbols")
            .when(gone("ABCDEFGHIJKLMNOPQRSTUVWXYZ") * 3 > size, "capitals").otherwise("prose"))


def rake(cells: DataFrame, weight: str, targets: dict[str, str], tolerance: float = TOLERANCE,
         most: str | None = None) -> DataFrame:
    """Adds ``raked``: ``weight`` adjusted until each margin sums to its targets.

    ``targets`` names, per margin column, the column with the share wanted for
    its value; the shares of a margin sum to 1.  ``most`` names a column that ``raked`` must not pass:
    a cell that reaches it stays there, and the other cells of its margins grow instead.
    """
    fitted = cells.withColumn("raked", F.col(weight).cast("double"))
    raked = F.col("raked")
    full = raked >= F.col(most) if most else F.lit(False)
    before = float("inf")
    for _ in range(MAX_CHECKS):
        for _ in range(PASSES):
            for margin, share in targets.items():
                around = W.partitionBy(margin)
                own, free = F.sum("raked").over(around), F.sum(F.when(~full, raked)).over(around)
                others = F.when(free > 0, (F.col(share) - own + free) / free)
                # Cells at their limit stay there, unless the others would have to shrink by more than half for it.
                step = F.when(own <= 0, 0.0).when(others >= 0.5, F.when(full, raked).otherwise(raked * others)).otherwise(
                    raked * F.least(F.col(share) / own, F.lit(1.0)))
                fitted = fitted.withColumn("raked", F.greatest(F.least(step, most), F.col(weight) * LEAST) if most else step)
        fitted = stored(fitted)
        off = [fitted.groupBy(m).agg(F.abs(F.sum("raked") - F.first(s)).alias("off")) for m, s in targets.items()]
        worst = None
        for frame in off:
            found = frame.agg(F.max("off")).first()[0]
            worst = found if worst is None else max(worst, found or 0.0)
        if not worst or worst <= tolerance or worst > 0.9 * before:  # reached, or as near as the targets allow
            break
        before = worst
    return fitted


def target_shares(cells: DataFrame, most: str, targets: Targets) -> DataFrame:
    """Adds ``_share_<margin>``: the share wanted of each value, made to sum to 1 over the values there are.

    ``most`` names the column with the greatest share that a cell can fill.  A value whose cells can't fill its
    share gets what they can, and the others share the rest.
    """
    for margin, wanted in targets.items():
        if isinstance(wanted, dict):
            named = F.create_map(*[F.lit(x) for pair in wanted.items() for x in pair]) if wanted else F.lit(None)
            weight = F.coalesce(F.try_element_at(named, F.col(margin)), F.lit(0.0)).cast("double")
        else:
            weight = F.pow("_most", F.lit(wanted))
        values = stored(cells.groupBy(margin).agg(F.sum(most).alias("_most")).withColumn(
            "_w", F.when(F.col("_most") > 0, weight).otherwise(0.0)))
        scale, n_full = 0.0, -1
        while True:
            full = F.col("_w") * scale >= F.col("_most")
            n, filled, rest = values.agg(F.count_if(full), F.sum(F.when(full, F.col("_most"))),
                                         F.sum(F.when(~full, F.col("_w")))).first()
            if n == n_full or not rest:
                break
            # Values without tokens are full from the start; each turn can only fill more.
            scale, n_full = max(scale, (1 - (filled or 0.0)) / rest), n
        shares = values.select(margin, F.least(F.col("_w") * scale, "_most").alias(f"_share_{margin}"))
        cells = cells.join(shares, margin)
    return cells


def mix_documents(docs: DataFrame, targets: Targets | None = None, seed: int = SEED,
                  budget: float = BUDGET) -> DataFrame:
    """Every row with its ``tokens``, ``probability`` and whether it is ``selected``.

    ``docs`` has ``doc_id``, ``tokens`` and the margin columns; ``budget`` is the share of all tokens to keep.  Given shares are
    reached where the documents of each value can fill them at that budget; values without a share are left out.
    """
    targets = targets or TEMPERED
    margins = list(targets)
    keyed = docs.withColumns({f"_by_{m}": F.coalesce(F.col(m).cast("string"), F.lit("")) for m in margins})
    keys = [f"_by_{m}" for m in margins]
    cells = stored(keyed.groupBy(*keys).agg(F.sum("tokens").alias("_tokens")))
    everything = cells.agg(F.sum("_tokens")).first()[0] or 1
    # Shares of the budget: what a cell holds, and what an even draw would take of it.
    parts = cells.withColumns({"_most": F.col("_tokens") / (everything * budget), "_even": F.col("_tokens") / everything})
    wanted = target_shares(parts, "_most", {f"_by_{m}": t for m, t in targets.items()})
    unwanted = F.least(*[F.col(f"_share_{k}") for k in keys], F.lit(1.0)) <= 0
    wanted = stored(wanted.withColumn("_even", F.when(unwanted, 0.0).otherwise(F.col("_even"))))
    raked = rake(wanted, "_even", {k: f"_share_{k}" for k in keys}, most="_most")
    chances = raked.select(*keys, F.when(F.col("_tokens") > 0, F.col("raked") / F.col("_most")).otherwise(1.0).alias("probability"))
    # Rows without an id are drawn by what they hold, so that they don't all share one fate.
    held = F.when(F.col("doc_id").isNull(), F.xxhash64(*[c for c in ("text", "tokens", *margins) if c in docs.columns]))
    drawn = F.xxhash64(F.lit(seed), "doc_id", held).bitwiseAND(F.lit(2**53 - 1)) / float(2**53)
    return keyed.drop("probability", "selected").join(chances, keys).withColumn(
        "selected", drawn < F.col("probability")).drop(*keys)


def weighed(docs: DataFrame) -> DataFrame:
    """``docs`` with the number of words as ``tokens`` and the form of the text as ``topic``."""
    words = F.regexp_count(text_or_empty(F.col("text")), F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint")
    return docs.withColumns({"tokens": words, "topic": text_form(F.col("text"))})


def corpus_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The draw of every document under the default mixture."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")
    return mix_documents(stored(weighed(docs).drop("text")))
