"""How the vocabularies of sources differ within each language, from one pass over the texts.

Every task counts terms in memory until its block is full, then hands on the block as a run sorted by term.
The runs of a term meet in one shard, where Spark's external sort merges them, and are folded into frequencies
as they stream by. Each pair of sources starts from the divergence that it would have without any term;
the terms then stream once more and correct that value for the sources that use them.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tokens import pieces, slices
from .workspace import stored

#: Runs of ASCII letters and characters beyond ASCII, as UTF-8 bytes.
TERM = re.compile(rb"[A-Za-z\x80-\xff]+")
#: Shares of terms are whole numbers out of this many parts, with this many occurrences added to each term.
PARTS, ADDED = 1_000_000_000, 2
#: Counted terms that a task holds before it hands on a run.
BLOCK_TERMS = 400_000
#: Cells of the tables of (term, source) that are compared at once.
CELLS = 1_000_000

RUN = pa.schema([("lang", pa.string()), ("term", pa.string()), ("source", pa.string()), ("n", pa.int64()), ("docs", pa.int64())])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of (lang, term, source) with occurrences and documents, each sorted by term."""
    found: dict[tuple[str, str], Counter] = defaultdict(Counter)
    spread: dict[tuple[str, str], Counter] = defaultdict(Counter)

    def run() -> Iterator[pa.RecordBatch]:
        rows = {name: [] for name in RUN.names}
        for (lang, source), counts in found.items():
            rows["lang"] += [lang] * len(counts)
            rows["source"] += [source] * len(counts)
            rows["term"] += [term.decode() for term in counts]
            rows["n"] += counts.values()
            rows["docs"] += map(spread[lang, source].__getitem__, counts)
        found.clear()
        spread.clear()
        order = [("lang", "ascending"), ("term", "ascending"), ("source", "ascending")]
        yield from pa.table(rows, RUN).sort_by(order).to_batches(max_chunksize=50_000)

    for batch in batches:
        for part in slices(batch):
            texts = part.column("text").cast(pa.large_binary()).fill_null(b"").to_pylist()
            groups = zip(part.column("lang").to_pylist(), part.column("source").to_pylist(), strict=True)
            for group, text in zip(groups, texts, strict=True):
                terms: set[bytes] = set()
                for piece in pieces(text):
                    words = TERM.findall(piece.lower())
                    found[group].update(words)
                    terms.update(words)
                spread[group].update(terms)
            if sum(map(len, found.values())) > BLOCK_TERMS:
                yield from run()
    yield from run()


def _folded(least: int):
    """Fold merged runs into one row per term: its sources and their counts, if enough documents hold it."""
    keys = ["lang", "term"]

    def whole_terms(table: pa.Table) -> Iterator[pa.RecordBatch]:
        terms = table.group_by(keys, use_threads=False).aggregate([("source", "list"), ("n", "list"), ("docs", "sum")])
        kept = terms.filter(pc.greater_equal(terms["docs_sum"], least))
        yield from kept.select(["lang", "term", "source_list", "n_list"]).rename_columns([*keys, "sources", "counts"]).to_batches()

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = RUN.empty_table()
        for batch in batches:
            if not len(batch):
                continue
            # The last term of a batch may go on in the next one.
            lang, term = batch.column("lang")[-1], batch.column("term")[-1]
            table = pa.concat_tables([rest, pa.Table.from_batches([batch]).cast(RUN)])
            sums = table.group_by([*keys, "source"], use_threads=False).aggregate([("n", "sum"), ("docs", "sum")])
            table = sums.rename_columns([*keys, "source", "n", "docs"]).select(RUN.names).cast(RUN)
            last = pc.and_(pc.equal(table["lang"], lang), pc.equal(table["term"], term))
            rest = table.filter(last)
            yield from whole_terms(table.filter(pc.invert(last)))
        yield from whole_terms(rest)

    return fold


def shares(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(PARTS * (counts + ADDED) / total) in whole numbers, without a product beyond 64 bits."""
    rest, value = counts + ADDED, np.zeros(np.broadcast_shapes(counts.shape, total.shape), np.int64)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        value = value * 1000 + digits
    return value + 1


def gaps(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """floor((p - q)^2 / (p + q))."""
    return (p - q) ** 2 // (p + q)


def _corrections(sources: dict[str, list[str]], totals: dict[str, np.ndarray]):
    """Sum over the terms of a partition what each changes in the value of every pair of sources."""

    def correct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {lang: np.zeros((len(names), len(names)), np.int64) for lang, names in sources.items()}
        places = {lang: {name: i for i, name in enumerate(names)} for lang, names in sources.items()}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            for lang in dict.fromkeys(langs.tolist()):
                rows = batch.filter(pa.array(langs == lang))
                total, place = totals[lang], places[lang]
                bare = shares(np.zeros(1, np.int64), total)
                without = gaps(bare[:, None], bare)
                step = max(CELLS // max(len(total), 1) // 20, 1)
                for start in range(0, len(rows), step):
                    part = rows.slice(start, step)
                    lists = part.column("sources")
                    term = np.repeat(np.arange(len(part)), lists.value_lengths().to_numpy())
                    source = np.array([place[name] for name in lists.flatten().to_pylist()], np.int64)
                    counts = np.zeros((len(part), len(total)), np.int64)
                    counts[term, source] = part.column("counts").flatten().to_numpy()
                    share = shares(counts, total)
                    for i in np.unique(source).tolist():
                        # Terms of source i against all others; a term that both use counts once, from the lower one.
                        used = term[source == i]
                        change = gaps(share[used, i][:, None], share[used]) - without[i]
                        change[:, :i][counts[used, :i] > 0] = 0
                        sums[lang][i] += change.sum(0)
        for lang, table in sums.items():
            both = table + table.T
            first, second = np.nonzero(both)
            names = np.array(sources[lang], object)
            yield pa.RecordBatch.from_pydict(
                {
                    "lang": pa.array([lang] * len(first), pa.string()),
                    "source": pa.array(names[first], pa.string()),
                    "item": pa.array(names[second], pa.string()),
                    "change": pa.array(both[first, second]),
                }
            )

    return correct


def _share(count: Column, total: Column) -> Column:
    wide = (count + ADDED).cast("decimal(38,0)") * PARTS
    return F.floor(wide / total).cast("long") + 1


def audit_sources(docs: DataFrame, least_documents: int = 10, top_terms: int = 10) -> DataFrame:
    """Compare the term shares of the sources of each language, pair by pair and term by term.

    `docs` has text, lang and source; nulls are read as ''. Terms are runs of letters and of characters beyond
    ASCII, with A-Z in lower case; a language keeps those in at least `least_documents` of its documents.
    A share is 1 + floor(1e9 * (count + 2) / (N + 2 V)) over the V kept terms with N occurrences in the source,
    and two shares p and q differ by floor((p - q)^2 / (p + q)).

    Returns lang, source, part, item, value and rank. Part `pair`: item is another source of the language,
    value the sum over all kept terms, 0 if there are none. Part `term`: item is a kept term that the source
    uses more than its language does, for the `top_terms` with the greatest difference. Ranks start from 1,
    by value descending, then item.

    Documents without text form a source too. Repeated rows count each. An empty table gives no rows.
    """
    spark = docs.sparkSession
    named = docs.select("text", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source")])
    runs = named.mapInArrow(_runs, "lang string, term string, source string, n long, docs long")
    shards = runs.repartition("lang", "term").sortWithinPartitions("lang", "term", "source")
    terms = shards.mapInArrow(_folded(least_documents), "lang string, term string, sources array<string>, counts array<long>")
    terms = stored(terms, "terms")

    counts = terms.select("lang", "term", F.explode(F.arrays_zip("sources", "counts")).alias("use")).select(
        "lang", "term", F.col("use.sources").alias("source"), F.col("use.counts").alias("n")
    )
    kept = terms.groupBy("lang").agg(F.count("*").alias("kept"))
    used = counts.groupBy("lang", "source").agg(F.sum("n").alias("used"))
    groups = named.select("lang", "source").distinct().join(used, ["lang", "source"], "left").join(kept, "lang", "left")
    zero = F.lit(0).cast("long")
    groups = stored(groups.select("lang", "source", F.coalesce("used", zero).alias("used"), F.coalesce("kept", zero).alias("kept")), "groups")

    # One row per source, where the report itself has one per pair of sources.
    sources, totals = defaultdict(list), defaultdict(list)
    for row in groups.filter("kept > 0").collect():
        sources[row.lang].append(row.source)
        totals[row.lang].append(row.used + ADDED * row.kept)
    correct = _corrections(dict(sources), {lang: np.array(total, np.int64) for lang, total in totals.items()})
    changes = terms.mapInArrow(correct, "lang string, source string, item string, change long")
    changes = changes.groupBy("lang", "source", "item").agg(F.sum("change").alias("change"))
    total = F.col("used") + ADDED * F.col("kept")
    p = groups.select("lang", "source", "kept", total.alias("total"))
    q = groups.select("lang", F.col("source").alias("item"), total.alias("other"))
    bare = p.join(q, "lang").filter("source <> item").join(changes, ["lang", "source", "item"], "left")
    share_p, share_q = _share(zero, F.col("total")), _share(zero, F.col("other"))
    none = F.floor((share_p - share_q) * (share_p - share_q) / (share_p + share_q).cast("decimal(20,0)")).cast("long")
    value = F.when(F.col("kept") > 0, F.col("kept") * none + F.coalesce("change", zero)).otherwise(zero)
    pairs = bare.select("lang", "source", F.lit("pair").alias("part"), "item", value.alias("value"))

    whole = groups.groupBy("lang").agg((F.sum("used") + ADDED * F.first("kept")).alias("whole"))
    in_lang = terms.join(whole, "lang").select(
        "lang", F.explode(F.arrays_zip("sources", "counts")).alias("use"), "term",
        _share(F.aggregate("counts", zero, lambda a, b: a + b), F.col("whole")).alias("q"),
    )
    rates = in_lang.select("lang", "term", "q", F.col("use.sources").alias("source"), F.col("use.counts").alias("n")).join(
        p, ["lang", "source"]
    ).withColumn("p", _share(F.col("n"), F.col("total")))
    gap = F.floor(((F.col("p") - F.col("q")) * (F.col("p") - F.col("q"))).cast("decimal(20,0)") / (F.col("p") + F.col("q")))
    own = rates.filter("n > 0 and p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), gap.cast("long").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    first = own.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(first)
