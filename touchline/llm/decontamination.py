"""Detect benchmark passages in a corpus using spaced seeds, tolerating token substitutions.

A spaced seed (Ma, Tromp and Li, 2002) hashes only the tokens at the `#` positions of a mask, so
substitutions at the `-` positions do not affect it. Corpus seeds are joined with benchmark seeds,
and the tokens around each hit are compared. Only DataFrame functions are used. The benchmark's
seeds are broadcast in blocks of bounded size to avoid shuffling the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.corpus import save, text_or_empty
from touchline.operators.keyed import union_by_name
from touchline.operators.ordered import with_prior_totals

# Limits broadcast size: a block has at most this many seed positions, plus those of one chunk.
BLOCK_TOKENS = 1_000_000
# Items are indexed in chunks of this many positions, so that a long item cannot overflow a block.
PIECE_TOKENS = 1_000


@dataclass(frozen=True)
class SeedConfig:
    """Seed settings: an overlap is `window` aligned tokens with at most `substitutions` mismatches.

    An item too short for that must match exactly and in full, and have at least `shortest_item`
    tokens. Shorter items would match by chance and are skipped.

    The masks must be lossless: for any placement of the substitutions, some mask still matches.
    """

    masks: tuple[str, ...] = ("#-#####", "###---##-#")
    window: int = 13
    substitutions: int = 2
    shortest_item: int = 8

    def __post_init__(self) -> None:
        if not all(mask.startswith("#") and mask.endswith("#") for mask in self.masks):
            raise ValueError("A mask must start and end with #.")
        if self.shortest_item < min(map(len, self.masks)):
            raise ValueError("No mask fits into the shortest item.")
        if self.reach + self.window > 63:
            raise ValueError(
                "The windows around a seed must not span more than 63 tokens."
            )
        placements = [
            {shift + i for i, symbol in enumerate(mask) if symbol == "#"}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(
                match_positions.isdisjoint(mismatches) for match_positions in placements
            ):
                raise ValueError(
                    f"The masks miss a window with substitutions at {mismatches}."
                )

    @property
    def reach(self) -> int:
        """The maximum number of tokens between a window's start and a seed inside it."""
        return self.window - min(map(len, self.masks))


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: SeedConfig = SeedConfig()
) -> DataFrame:
    """Return one row per overlapping pair of text and benchmark item (`item_id`, `text`).

    Tokens are lower-cased runs of letters, marks and digits, so matching ignores case and
    punctuation. A position beyond the end of either text counts as a substitution. Texts with
    fewer than `config.shortest_item` tokens, including null and empty ones, never match.

    Returns doc_id, text_hash, item_id, and `first_token` and `end_token`, which bound all verified
    seeds in the document. Null ids are preserved; duplicate rows in either table count once. Long
    texts are not truncated, other columns are not read, and the result is empty if either table
    is empty.
    """
    chunks = save(_chunk_benchmark_items(benchmark, config))
    assigned_chunks = with_prior_totals(
        chunks, [], ["piece"], {"before": F.col("last") - F.col("first") + 1}
    )
    assigned_chunks = save(
        assigned_chunks.withColumn("block", F.floor(F.col("before") / BLOCK_TOKENS))
    )
    last_block = assigned_chunks.agg(F.max("block")).first()[0] or 0

    texts = docs.select(
        "doc_id", _text_hash().alias("text_hash"), _tokenize().alias("tokens")
    )
    hits = union_by_name(
        _verified_hits(texts, assigned_chunks.filter(F.col("block") == block), config)
        for block in range(last_block + 1)
    )
    return hits.groupBy("doc_id", "text_hash", "item_id").agg(
        F.min("at").alias("first_token"),
        F.max(F.col("at") + F.col("span")).alias("end_token"),
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SeedConfig = SeedConfig()
) -> DataFrame:
    """Return doc_id, a `contaminated` flag, `n_items` and `first_item_id` for each row."""
    overlaps = find_benchmark_overlaps(docs, benchmark, config)
    overlap_stats = overlaps.groupBy(F.struct("doc_id", "text_hash").alias("key")).agg(
        F.count("*").alias("n_items"), F.min("item_id").alias("first_item_id")
    )
    doc_keys = docs.select(
        F.struct("doc_id", _text_hash().alias("text_hash")).alias("key")
    )
    return doc_keys.join(save(overlap_stats), "key", "left").select(
        "key.doc_id",
        F.isnotnull("n_items").alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "first_item_id",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SeedConfig = SeedConfig()
) -> DataFrame:
    """Return the rows that overlap no benchmark item, preserving all columns and duplicates."""
    overlaps = find_benchmark_overlaps(docs, benchmark, config)
    contaminated_keys = save(
        overlaps.select(F.struct("doc_id", "text_hash").alias("key")).distinct()
    )
    join_key = F.struct("doc_id", _text_hash().alias("text_hash"))
    keyed_docs = docs.select(join_key.alias("key"), F.struct("*").alias("row"))
    return keyed_docs.join(contaminated_keys, "key", "left_anti").select("row.*")


def _text_hash() -> Column:
    return F.xxhash64(text_or_empty())


def _tokenize() -> Column:
    return F.regexp_extract_all(
        F.lower(text_or_empty()), F.lit(r"[a-z\p{L}\p{M}\p{N}]+"), 0
    )


def _chunk_benchmark_items(benchmark: DataFrame, config: SeedConfig) -> DataFrame:
    """Split items into chunks with seeds from `first` to `last` and a one-window margin each side.

    `needed` is the minimum number of tokens in a window that must match the item.
    """
    items = benchmark.select("item_id", _tokenize().alias("tokens")).distinct()
    items = items.filter(F.size("tokens") >= config.shortest_item)
    items = items.withColumn("digest", F.xxhash64("tokens"))
    starts = F.sequence(F.lit(0), F.size("tokens") - 1, F.lit(PIECE_TOKENS))
    start = F.col("start")
    margin = F.least(start, F.lit(config.window))
    return items.withColumn("start", F.explode(starts)).select(
        F.xxhash64("item_id", "digest", "start").alias("piece"),
        "item_id",
        F.slice(
            "tokens", start - margin + 1, margin + PIECE_TOKENS + config.window
        ).alias("tokens"),
        margin.alias("first"),
        (margin + F.least(F.size("tokens") - start, F.lit(PIECE_TOKENS)) - 1).alias(
            "last"
        ),
        F.least(F.size("tokens"), F.lit(config.window - config.substitutions)).alias(
            "needed"
        ),
    )


def _with_seeds(texts: DataFrame, config: SeedConfig) -> DataFrame:
    """Explode to one row per mask and token position `at`, with the `seed` and mask `span`."""
    position = F.col("at")

    def build_seed(mask_index: int, mask: str) -> Column:
        seed_tokens = (
            F.get("tokens", position + i)
            for i, symbol in enumerate(mask)
            if symbol == "#"
        )
        seed_hash = F.xxhash64(F.lit(mask_index), *seed_tokens)
        return F.struct(seed_hash.alias("seed"), F.lit(len(mask)).alias("span"))

    exploded = texts.select(
        "*", F.posexplode_outer("tokens").alias("at", "token")
    ).drop("token")
    seeds = F.array(
        *(build_seed(mask_index, mask) for mask_index, mask in enumerate(config.masks))
    )
    return exploded.select("*", F.inline(seeds)).filter(
        position + F.col("span") <= F.size("tokens")
    )


def _verified_hits(
    texts: DataFrame, chunks: DataFrame, config: SeedConfig
) -> DataFrame:
    """Return the seed hits that lie in an overlap. Runs as a single whole-stage codegen stage."""
    index = _with_seeds(chunks, config).filter(
        F.col("at").between(F.col("first"), F.col("last"))
    )
    index = index.select("seed", "piece", F.col("at").alias("item_at"))
    items = chunks.select(
        "piece", "item_id", "needed", F.col("tokens").alias("item_tokens")
    )
    hits = _with_seeds(texts, config).join(F.broadcast(index), "seed")
    hits = hits.join(F.broadcast(items), "piece")

    # Bit i is set if the tokens match at offset i from the start of the hit's earliest window.
    lookback = config.reach

    def match_bit(bit: int) -> Column:
        doc_token = F.get("tokens", F.col("at") + (bit - lookback))
        item_token = F.get("item_tokens", F.col("item_at") + (bit - lookback))
        return F.when(
            doc_token == item_token, F.lit(1 << bit).cast("bigint")
        ).otherwise(0)

    match_bitmap = reduce(add, map(match_bit, range(lookback + config.window)))
    # Exploding stops the optimizer from inlining the comparisons into every window's check.
    bits = F.explode(F.array(match_bitmap)).alias("bits")
    compared = hits.select(
        "doc_id", "text_hash", "item_id", "at", "span", "needed", bits
    )
    window_mask = (1 << config.window) - 1
    match_counts = (
        F.bit_count(F.col("bits").bitwiseAND(window_mask << i))
        for i in range(lookback + 1)
    )
    return compared.filter(F.array_max(F.array(*match_counts)) >= F.col("needed"))
