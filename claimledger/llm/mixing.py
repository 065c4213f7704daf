"""Mix sources to target weights using pivotal sampling (Deville and Tillé, 1998), in pure Spark SQL.

A source with a sampling rate of 1.4 contributes each document once, and a second time with probability
0.4. Independent draws would miss the target by many documents. Instead, each pivotal step randomly
transfers probability between two undecided documents until one is decided, preserving both their
expectations and their combined expected word count. The other advances to the next step, first within a
small block and then up a tree of blocks. Only the last document of each source is rounded independently.
"""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    coalesce,
    col,
    collect_list,
    create_map,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    shiftrightunsigned,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from claimledger.llm.frames import unique_column_name, flatten_struct, with_lookup
from claimledger.scale.keyed import skew_safe_join
from claimledger.scale.ordered import number_rows
from claimledger.session import Pin, pin_as_table, working_tables

# Number of undecided documents per block of the reduction tree.
FAN_IN = 128

type Weights = Mapping[str | None, float] | Callable[[DataFrame], DataFrame]


def word_count() -> Column:
    """Count the words in `text`, delimited by ASCII whitespace. Null text counts as 0."""
    return coalesce(regexp_count("text", lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "long"
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    size: Column | None = None,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add each row's number of `copies` in the mix, along with its `size`, `source_size` and `target`.

    `budget` times the total size is allocated to sources by weight. Each source is capped at `max_copies`
    times its own size, and the excess is redistributed among the others. A source's sampled size is within
    one document of its target. The same rows and `seed` give the same mix, regardless of partitioning.

    `weights` maps each `source` to its weight, or is a function that adds `weight` to a DataFrame with one
    row per source. `size` defaults to the word count.

    A null source is treated like any other. Sources without a positive weight and rows with a null or
    non-positive size get no copies. Rows with a duplicate or null `doc_id` are sampled as separate rows.
    """
    row_col = unique_column_name(docs, "row")
    size = word_count() if size is None else greatest(size.cast("long"), lit(0))
    row_metadata = struct(monotonically_increasing_id().alias("id"), size.alias("size"))
    numbered = pin_as_table(docs.withColumn(row_col, row_metadata))
    rows = numbered.select(f"{row_col}.*", "source", "doc_id")
    with working_tables(docs.sparkSession) as pin:
        sources = pin(rows.groupBy("source").agg(F.sum("size").alias("source_size")))
        sources = pin_as_table(
            _with_sampling_rates(
                pin(_with_source_weights(sources, weights)), budget, max_copies
            )
        )
        rounded_up = pin_as_table(_sample_extra_copies(rows, sources, seed, pin))

    stats_col = unique_column_name(numbered, "of_source")
    extra_col = unique_column_name(numbered, "extra")
    rates = sources.select("source", struct("source_size", "target", "rate"))
    planned = with_lookup(numbered, col("source"), rates, stats_col)
    planned = with_lookup(
        planned, col(row_col)["id"], rounded_up.select("id", lit(1)), extra_col
    )
    copies = floor(col(stats_col)["rate"]) + coalesce(extra_col, lit(0))
    result = struct(
        col(row_col)["size"].alias("size"),
        col(stats_col)["source_size"].alias("source_size"),
        col(stats_col)["target"].alias("target"),
        when(col(row_col)["size"] > 0, copies).otherwise(0).cast("int").alias("copies"),
    )
    return flatten_struct(
        planned.withColumn(row_col, result).drop(stats_col, extra_col), row_col
    )


def mix_sources(
    docs: DataFrame, weights: Weights, size: Column | None = None, **options: float
) -> DataFrame:
    """Return each row of `docs`, unchanged, as many times as `plan_mix` specifies."""
    size = word_count() if size is None else size
    packed = docs.select(
        "doc_id", "source", size.alias("size"), struct("*").alias("whole")
    )
    planned = plan_mix(packed, weights, col("size"), **options)
    return planned.select(inline(array_repeat("whole", col("copies"))))


def _with_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if callable(weights):
        weighted = weights(sources)
    else:
        map_args = [
            lit(item)
            for pair in weights.items()
            if pair[0] is not None
            for item in pair
        ]
        weight = create_map(*map_args).cast("map<string, double>")[col("source")]
        weight = when(col("source").isNull(), weights.get(None)).otherwise(weight)
        weighted = sources.withColumn("weight", weight)
    return weighted.withColumn(
        "weight", greatest(col("weight").cast("double"), lit(0.0))
    )


def _with_sampling_rates(
    sources: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Add each source's `target` size and sampling `rate` (the expected number of copies per document)."""
    size = col("source_size")
    weight = col("weight")
    # Water-filling: raise the size per unit of weight as sources reach their cap, until no more do.
    level = 0.0
    while True:
        is_capped = size * max_copies <= weight * level
        remaining_budget = F.sum(size) * budget - F.sum(
            when(is_capped, size * max_copies).otherwise(0)
        )
        (next_level,) = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()
        if next_level is None or next_level <= level:
            break
        level = next_level
    target = least((size * max_copies).cast("double"), weight * level)
    return sources.withColumns(
        {"target": target, "rate": coalesce(try_divide(target, size), lit(0.0))}
    )


def _sample_extra_copies(
    rows: DataFrame, sources: DataFrame, seed: int, keep: Pin
) -> DataFrame:
    """Return the `id` of each row sampled for one extra copy beyond the integer part of its rate."""
    probability = col("rate") - floor("rate")
    # `mass` is the additional size that a row is expected to contribute.
    fractional = (
        skew_safe_join(rows, sources, ["source"])
        .filter((probability > 0) & (col("size") > 0))
        .withColumns(
            {"mass": probability * col("size"), "lot": xxhash64(lit(seed), "doc_id")}
        )
        .select("source", "lot", "size", "id", "mass")
    )
    # Number each source's rows consecutively so every block is small. Sorting longest first pairs documents
    # of similar size, which preserves the length distribution and leaves a shorter one for the final rounding.
    leaves = number_rows(fractional, ["source", desc("size"), "lot", "id"], "block")
    candidate = struct(col("block").alias("leaf"), "size", "mass", "id")
    undecided = leaves.select("source", "block", candidate.alias("contender"))
    selected_ids = []
    level = 0
    num_leaves = leaves.count()
    while FAN_IN**level <= num_leaves:
        blocks = keep(_merge_blocks(undecided, xxhash64(lit(seed), lit(level))))
        selected_ids.append(blocks.select(explode("won").alias("id")))
        undecided, level = blocks.drop("won"), level + 1
    last = col("contender")
    rounded_up = undecided.filter(
        _uniform_draw(last, lit(seed)) * last["size"] < last["mass"]
    ).select("contender.id")
    return reduce(DataFrame.unionByName, selected_ids, rounded_up)


def _merge_blocks(undecided: DataFrame, salt: Column) -> DataFrame:
    """Merge every `FAN_IN` blocks into one, applying pivotal steps until one undecided candidate remains."""
    blocks = undecided.groupBy(
        "source", floor(col("block") / FAN_IN).alias("block")
    ).agg(sort_array(collect_list("contender")).alias("line"))
    candidates = col("line")
    initial_state = struct(
        candidates[0].alias("contender"), array().cast("array<long>").alias("won")
    )
    final_state = aggregate(
        F.slice(candidates, 2, FAN_IN),
        initial_state,
        lambda acc, x: _pivotal_step(acc, x, salt),
    )
    return blocks.select("source", "block", inline(array(final_state)))


def _pivotal_step(state: Column, incoming: Column, salt: Column) -> Column:
    """Randomly transfer as much mass as possible to the current or incoming candidate, preserving expectations."""
    current = state["contender"]
    total_mass = current["mass"] + incoming["mass"]
    max_mass = least(total_mass, current["size"])
    min_mass = greatest(total_mass - incoming["size"], lit(0.0))
    current_receives = (
        _uniform_draw(incoming, salt) * (max_mass - min_mass)
        < current["mass"] - min_mass
    )

    def transfer_mass(receiver: Column, donor: Column) -> Column:
        receiver_selected = struct(
            donor.withField("mass", total_mass - receiver["size"]).alias("contender"),
            array_append(state["won"], receiver["id"]).alias("won"),
        )
        donor_rejected = struct(
            receiver.withField("mass", total_mass).alias("contender"),
            state["won"].alias("won"),
        )
        return when(total_mass >= receiver["size"], receiver_selected).otherwise(
            donor_rejected
        )

    return when(current_receives, transfer_mass(current, incoming)).otherwise(
        transfer_mass(incoming, current)
    )


def _uniform_draw(candidate: Column, salt: Column) -> Column:
    """Return a deterministic uniform value in [0, 1) for each combination of `candidate` and `salt`."""
    return shiftrightunsigned(xxhash64(candidate["leaf"], salt), 11) / 2.0**53
