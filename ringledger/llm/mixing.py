"""Mix corpus sources with temperature sampling, up to a token budget.

A source's weight is its share of the tokens raised to an exponent, then normalised: 1 keeps the
natural distribution and 0 makes it uniform. The exponent is found by bisection.

Each source is hashed into blocks, and every epoch visits them in a different permutation. A source
contributes as many full epochs as fit in its quota, followed by a partial epoch. Sampling a
document requires only its source's row of the plan, so documents need no global sort or row
numbering.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from math import fsum, log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from ringledger.llm.columns import unpack_row
from ringledger.operators.skew import lookup_join
from ringledger.storage import materialize, scratch_folder

# The per-epoch sampling order key ("turn") has 62 bits: the block position, then a document hash.
_TURN_BITS, _MOST_BLOCK_BITS = 62, 30
# Number of bits of the quota cutoff resolved by each radix selection pass.
_RADIX_BITS = 8
_BISECTIONS = 60
# Fraction of the gap between the natural and maximum entropy to close when no target is given.
_DEFAULT_BALANCING_FACTOR = 0.75


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan with each source's ``tokens``, ``weight``, ``quota`` and ``epochs``."""

    sources: DataFrame
    exponent: float
    entropy: float
    seed: int


def plan_mix(
    token_counts: DataFrame,
    budget: int | None = None,
    target_entropy: float | None = None,
    max_epochs: float = 4.0,
    block_tokens: int = 1 << 16,
    seed: int = 0,
) -> MixPlan:
    """Build a plan to sample ``budget`` tokens, defaulting to the corpus total.

    ``token_counts`` is a materialized table with each document's ``doc_id``, ``source`` and
    ``n_tokens``. Weights are flattened until their entropy reaches ``target_entropy`` bits or a
    source would exceed ``max_epochs`` epochs. Raises ``ValueError`` if the budget cannot be met
    within that limit.

    A null source is treated as a separate source. Null and negative counts are treated as 0, and
    sources without tokens are excluded. Rows with the same id and source are sampled together.
    """
    documents = token_counts.select(
        "doc_id", _source_key(), greatest("n_tokens", lit(0)).alias("n")
    )
    totals = documents.groupBy("key").agg(
        F.sum("n").alias("tokens"), count("*").alias("row_count")
    )
    with scratch_folder(token_counts.sparkSession) as scratch_dir:
        totals = materialize(totals.filter(col("tokens") > 0), f"{scratch_dir}/totals")
        # Safe to collect for any number of sources: N tokens allow at most sqrt(2N) distinct sizes.
        size_counts = dict(totals.groupBy("tokens").count().collect())
        budget = _total_tokens(size_counts) if budget is None else budget
        exponent = find_exponent(size_counts, budget, target_entropy, max_epochs)

        block_bits = floor(F.log2(greatest(col("tokens") / block_tokens, lit(1))))
        sources = (
            totals.withColumn(
                "weight", F.pow("tokens", exponent) / _power_sum(size_counts, exponent)
            )
            .withColumn("quota", floor(col("weight") * budget + 1e-6))
            .withColumn("whole_epochs", expr("quota div tokens"))
            .withColumn(
                "block_bits", least(block_bits, lit(_MOST_BLOCK_BITS)).cast("int")
            )
        )
        sources = sources.join(
            _find_quota_cutoffs(documents, sources, seed, scratch_dir), "key"
        )
        epochs = (col("quota") / col("tokens")).alias("epochs")
        sources = materialize(sources.select("key.source", "*", epochs))
    return MixPlan(sources, exponent, entropy(size_counts, exponent), seed)


def sample_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return each row once per draw, adding ``weight``, ``epoch``, ``block`` and ``progress``.

    No source exceeds its quota, and any shortfall is smaller than its next document. ``progress``
    runs from 0 to 1 within every source, so sorting by it interleaves the sources' blocks evenly.

    Document text is not read. Rows whose source is missing from the plan are dropped, empty input
    returns no rows, and the added columns overwrite existing columns of the same name.
    """
    rows = docs.select("doc_id", _source_key(), struct("*").alias("row"))
    rows = lookup_join(
        rows, plan.sources, "key", spread_by=["doc_id"], sizes=plan.sources
    )
    in_last_epoch = _sampling_order_key(col("whole_epochs"), plan.seed) < col("cutoff")
    num_draws = col("whole_epochs") + in_last_epoch.cast("int")
    rows = rows.withColumn(
        "epoch", explode(when(num_draws > 0, sequence(lit(0), num_draws - 1)))
    )

    num_blocks = F.pow(2, "block_bits")
    total_epochs = col("whole_epochs") + col("cutoff") / 2.0**_TURN_BITS
    added_columns = struct(
        "weight",
        "epoch",
        _block_id(plan.seed).alias("block"),
        (
            (col("epoch") + _block_position(col("epoch"), plan.seed) / num_blocks)
            / total_epochs
        ).alias("progress"),
    )
    return unpack_row(rows, added_columns)


def find_exponent(
    size_counts: Mapping[int, int],
    budget: int,
    target_entropy: float | None,
    max_epochs: float,
) -> float:
    """Find the sampling exponent. ``size_counts`` maps token count to number of sources."""
    if not size_counts:
        return 1.0
    if not 0 <= budget <= max_epochs * _total_tokens(size_counts):
        raise ValueError(
            f"{budget} tokens can't be drawn in at most {max_epochs} epochs"
        )
    if target_entropy is None:
        natural_entropy = entropy(size_counts, 1)
        max_entropy = entropy(size_counts, 0)
        target_entropy = natural_entropy + _DEFAULT_BALANCING_FACTOR * (
            max_entropy - natural_entropy
        )

    def within_epoch_limit(exponent: float) -> bool:
        return (
            budget
            * min(size_counts) ** (exponent - 1)
            / _power_sum(size_counts, exponent)
            <= max_epochs
        )

    # Both the entropy and the smallest source's epoch count decrease as the exponent increases.
    return _bisect_min_exponent(
        lambda exponent: entropy(size_counts, exponent) <= target_entropy
        and within_epoch_limit(exponent)
    )


def entropy(size_counts: Mapping[int, int], exponent: float) -> float:
    """Return the entropy of the source weights, in bits."""
    total_weight = _power_sum(size_counts, exponent)
    weights = (
        (tokens**exponent / total_weight, num_sources)
        for tokens, num_sources in size_counts.items()
    )
    return fsum(
        num_sources * weight * log2(1 / weight) for weight, num_sources in weights
    )


def _bisect_min_exponent(predicate: Callable[[float], bool]) -> float:
    """Bisect for the smallest exponent satisfying a monotonic predicate; return 1 if none does."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTIONS):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


def _power_sum(size_counts: Mapping[int, int], exponent: float) -> float:
    return fsum(
        num_sources * tokens**exponent for tokens, num_sources in size_counts.items()
    )


def _total_tokens(size_counts: Mapping[int, int]) -> int:
    return sum(num_sources * tokens for tokens, num_sources in size_counts.items())


def _find_quota_cutoffs(
    documents: DataFrame, sources: DataFrame, seed: int, scratch_dir: str
) -> DataFrame:
    """Find the first sampling order key in each source's last epoch that exceeds its quota.

    Uses radix selection. Each pass sums tokens by the next digit of the order key and narrows to
    the digit where the running total exceeds the quota, so a window partition has at most 256 rows
    regardless of the source's size.
    """
    candidates = lookup_join(
        documents, sources, "key", spread_by=["doc_id"], sizes=sources
    ).select(
        "key",
        "n",
        _sampling_order_key(col("whole_epochs"), seed).alias("turn"),
        (col("quota") % col("tokens")).alias("spare"),
    )
    cumulative_tokens = F.sum("tokens").over(Window.partitionBy("key").orderBy("digit"))
    for shift in [*range(_TURN_BITS - _RADIX_BITS, 0, -_RADIX_BITS), 0]:
        digit_totals = candidates.groupBy(
            "key", "spare", shiftright("turn", shift).alias("digit")
        ).agg(
            F.sum("n").alias("tokens"),
            F.min("turn").alias("cutoff"),
            F.max("turn").alias("last"),
        )
        digit_totals = digit_totals.withColumn(
            "spare", col("spare") - cumulative_tokens + col("tokens")
        )
        cutoff_digits = digit_totals.filter(
            (col("spare") >= 0) & (col("spare") < col("tokens"))
        )
        cutoff_digits = materialize(cutoff_digits, f"{scratch_dir}/digits-{shift}")
        if cutoff_digits.filter(col("cutoff") < col("last")).isEmpty():
            break
        candidates = lookup_join(
            candidates.drop("spare"), cutoff_digits, "key", spread_by=["turn"]
        )
        candidates = candidates.filter(col("turn").between(col("cutoff"), col("last")))
        candidates = materialize(
            candidates.select("key", "n", "turn", "spare"),
            f"{scratch_dir}/pool-{shift}",
        )
    return cutoff_digits.select("key", "cutoff")


def _source_key() -> Column:
    """Build a null-safe join key from ``source``. Null fields compare equal inside a struct."""
    return struct(col("source").alias("source")).alias("key")


def _block_id(seed: int) -> Column:
    return _low_bits(xxhash64(lit(seed), lit("block"), "doc_id"), col("block_bits"))


def _block_position(epoch: Column, seed: int) -> Column:
    """Return a block's position in an epoch. An odd stride gives a permutation of 2**k blocks."""
    stride, shift = (
        _low_bits(xxhash64(lit(seed), lit(salt), "key", epoch), col("block_bits"))
        for salt in ("stride", "shift")
    )
    return _low_bits(_block_id(seed) * stride.bitwiseOR(1) + shift, col("block_bits"))


def _sampling_order_key(epoch: Column, seed: int) -> Column:
    hash_bits = _TURN_BITS - col("block_bits")
    doc_hash = _low_bits(xxhash64(lit(seed), epoch, "doc_id"), hash_bits)
    return (
        call_function("shiftleft", _block_position(epoch, seed), hash_bits) + doc_hash
    )


def _low_bits(value: Column, num_bits: Column) -> Column:
    return value.bitwiseAND(
        call_function("shiftleft", lit(1).cast("bigint"), num_bits) - 1
    )
