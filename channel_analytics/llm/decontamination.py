"""Benchmark decontamination: find benchmark passages in documents, with some words replaced."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .workspace import BROADCAST_ROWS, boxed, broadcast_if_small, stored

#: Words of a stretch in which equal words are counted.
STRETCH = 32
#: Equal words at equal places that make an overlap. Shorter items must be there whole.
LEAST_EQUAL = 11
#: Items with fewer words are too short to tell.
LEAST_WORDS = 8
#: Distances from one equal word to two others. However 11 equal words lie in a stretch of 32, three of them lie
#: like one of these; so do three of any 8 words in a row.
PATTERNS = ((1, 2), (1, 3), (1, 4), (1, 5), (1, 6), (2, 3), (2, 4), (2, 5), (2, 6), (3, 4), (3, 6), (5, 6))


def words_of(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _hashes(text: Column) -> Column:
    return F.transform(words_of(text), lambda w: F.xxhash64(w))


def _seeds(rows: DataFrame, key: str) -> DataFrame:
    """One row for each place in `words` and each pattern of words that starts there, with their hash."""
    size = F.size("words")
    places = [F.slice("words", p + 1, size).alias(f"w{p}") for p in range(1 + max(b for _, b in PATTERNS))]
    places = F.arrays_zip(F.sequence(F.lit(0), size - 1).alias("at"), *places)
    rows = rows.select(key, F.explode_outer(F.when(size >= LEAST_WORDS, places)).alias("z"))
    seeds = [F.xxhash64(F.lit(n), "z.w0", f"z.w{a}", f"z.w{b}") for n, (a, b) in enumerate(PATTERNS)]
    return rows.select(key, "z.at", F.explode(F.array(*seeds)).alias("seed"))


def find_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find every benchmark item of which a document repeats a passage.

    `docs` has doc_id and text, `benchmark` has item_id and text; other columns are ignored. Words are
    compared without case and punctuation. A passage counts if at least 11 words stand at equal places in a
    stretch of up to 32, so single words may be replaced; items of 8 to 11 words must be there whole, and
    shorter ones are too short to tell. Returns text_key (the hash of the document's text), doc_id, item_id,
    `at` (word where the stretch starts) and equal_words, one row for each document and item.

    Null and empty texts overlap with nothing; repeated rows are reported each; either table may be empty.
    """
    items = benchmark.select("item_id", _hashes(F.col("text")).alias("item")).distinct()
    items = items.filter(F.size("item") >= LEAST_WORDS).withColumn("item_no", F.monotonically_increasing_id())
    items = stored(items, "items")
    places = _seeds(items.withColumnRenamed("item", "words"), "item_no").withColumnRenamed("at", "item_at")
    places = stored(places, "item-seeds")

    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), _hashes(F.col("text")).alias("words"))
    seeds = _seeds(texts, "text_key")
    # A large benchmark is sought in portions that fit in memory.
    portions = places.count() // BROADCAST_ROWS + 1
    hits = None
    for portion in range(portions):
        known = places.filter(F.pmod(F.xxhash64("seed"), F.lit(portions)) == portion)
        met = seeds.join(F.broadcast(known), "seed").select("text_key", "item_no", "at", "item_at")
        hits = met if hits is None else hits.union(met)
    hits = hits.groupBy("text_key").agg(F.collect_set(F.struct("item_no", "at", "item_at")).alias("hits"))

    # Only the words around a hit go on with it.
    around = F.transform(
        "hits",
        lambda hit: F.struct(
            hit["item_no"].alias("item_no"),
            hit["item_at"].alias("item_at"),
            hit["at"].alias("at"),
            F.slice("words", _first(hit["at"], hit["item_at"]) + hit["at"] - hit["item_at"] + 1, 2 * STRETCH).alias("near"),
        ),
    )
    found = texts.join(stored(hits, "hits"), "text_key").select("doc_id", "text_key", F.explode_outer(around).alias("hit"))
    found = found.select("doc_id", "text_key", "hit.*").join(broadcast_if_small(items), "item_no")
    found = found.select("doc_id", "text_key", "item_id", F.explode_outer(_best_stretch()).alias("best"))
    found = found.filter("best is not null")
    best = F.max("best").alias("best")
    return found.groupBy("text_key", "doc_id", "item_id").agg(best).select(
        "text_key", "doc_id", "item_id", (-F.col("best.before")).alias("at"), "best.equal_words"
    )


def _first(at: Column, item_at: Column) -> Column:
    """First word of the item that can be in one stretch with a hit."""
    return F.greatest(item_at - STRETCH + 1, F.lit(0), item_at - at)


def _best_stretch() -> Column:
    """For one hit, the stretch around it with the most equal words if they are enough, else null."""
    shift = F.col("at") - F.col("item_at")
    first = _first(F.col("at"), F.col("item_at"))
    length = F.col("item_at") + STRETCH - first
    equal = F.zip_with(
        F.slice("item", first + 1, length),
        F.slice("near", F.lit(1), length),
        lambda a, b: F.coalesce((a == b).cast("int"), F.lit(0)),
    )
    needed = F.least(F.size("item"), F.lit(LEAST_EQUAL))

    def total(flags: Column) -> Column:
        return F.aggregate(flags, F.lit(0), lambda n, e: n + e)

    def best(flags: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(flags) - STRETCH, F.lit(0)))
        stretches = F.transform(
            starts,
            lambda s: F.struct(
                total(F.slice(flags, s + 1, F.lit(STRETCH))).alias("equal_words"), (-(first + shift + s)).alias("before")
            ),
        )
        most = F.array_max(stretches)
        return F.when(most["equal_words"] >= needed, most)

    return F.transform(F.array(equal), lambda flags: F.when(total(flags) >= needed, best(flags)))


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that repeat a benchmark passage, with the item, the place and the equal words."""
    return find_overlaps(docs, benchmark).select("doc_id", "item_id", "at", "equal_words")


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`docs` without the documents that repeat a benchmark passage; all columns stay as they are.

    Null and empty texts stay. Rows with equal texts share their fate.
    """
    hit = stored(find_overlaps(docs, benchmark).select(F.col("text_key").alias("hit_key")).distinct(), "contaminated")
    kept = boxed(docs, text_key=F.xxhash64("text")).join(broadcast_if_small(hit), F.col("text_key") == F.col("hit_key"), "left_anti")
    return kept.select("row.*")
