"""Secret scan: credential-like spans, judged by how many owners hold the same value."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .workspace import stored


@dataclass(frozen=True)
class Shape:
    """A kind of span: all matches of `pattern` whose `group` has at least `shortest` characters."""

    kind: str
    pattern: str
    group: int
    shortest: int


SHAPES = (
    Shape(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    Shape("access", r"AKIA[A-Z0-9]+", 0, 18),
    Shape("hex", r"[0-9a-f]{16,}", 0, 16),
)
#: Long opaque words. They count only where a single owner holds them.
OPAQUE = Shape("owned", r"[A-Za-z0-9+/_=-]{20,}", 0, 20)

SPAN = "array<struct<start:int,end:int,rank:int,kind:string,value:string>>"
#: Numbers that are passed on within one array before it joins the others, as every step copies the array it adds to.
BLOCK = 256


def passing_on(
    items: Column, first: int, following: Callable[[Column, Column], Column], result: Callable[[Column, Column], Column]
) -> Column:
    """`result(item, number)` for every item, with the number that `following(number, item)` gave for the item before."""

    def over(all_items: Column) -> Column:
        def step(numbers: Column, item: Column) -> Column:
            return F.concat(numbers, F.array(following(F.element_at(numbers, -1), item)))

        def block(done: Column, start: Column) -> Column:
            last = F.element_at(F.element_at(done, -1), -1)
            return F.concat(done, F.array(F.aggregate(F.slice(all_items, start, BLOCK), F.array(last), step)))

        starts = F.sequence(F.lit(1), F.greatest(F.size(all_items), F.lit(1)), F.lit(BLOCK))
        blocks = F.aggregate(starts, F.array(F.array(F.lit(first))), block)
        # The last number of a block is the first of the next.
        numbers = F.flatten(F.transform(blocks, lambda b: F.slice(b, 1, F.size(b) - 1)))
        return F.zip_with(all_items, numbers, result)

    # As the element of an array, the items are computed once and not for every block.
    return F.transform(F.array(items), over)[0]


def find_spans(text: Column, shape: Shape, rank: int) -> Column:
    """All spans of one shape, leftmost first and without overlaps, in characters with the end exclusive.

    The text between matches and the matches themselves give the positions by adding up their lengths.
    """
    between = F.split(text, shape.pattern, -1)
    whole = F.regexp_extract_all(text, F.lit(shape.pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(shape.pattern), F.lit(shape.group)) if shape.group else whole
    parts = F.arrays_zip(between.alias("between"), whole.alias("whole"), value.alias("value"))

    def end(at: Column, part: Column) -> Column:
        return at + F.length(part["between"]) + F.coalesce(F.length(part["whole"]), F.lit(0))

    def span(part: Column, at: Column) -> Column:
        return F.struct(
            (at + F.length(part["between"])).alias("start"),
            end(at, part).alias("end"),
            F.lit(rank).alias("rank"),
            F.lit(shape.kind).alias("kind"),
            part["value"].alias("value"),
        )

    found = F.filter(passing_on(parts, 0, end, span), lambda s: F.length(s["value"]) >= shape.shortest)
    return F.when(F.size(whole) > 0, found).otherwise(F.array().cast(SPAN))


def without_overlaps(spans: Column) -> Column:
    """The spans of the fixed shapes, and those opaque words that overlap none of them.

    One pass from the left meets every fixed span that starts before a word, one from the right all others.
    """

    def fixed(s: Column) -> Column:
        return s["rank"] < len(SHAPES)

    ahead = passing_on(
        F.sort_array(spans),
        0,
        lambda reached, s: F.when(fixed(s), F.greatest(reached, s["end"])).otherwise(reached),
        lambda s, reached: F.when(fixed(s) | (s["start"] >= reached), s),
    )
    behind = passing_on(
        F.reverse(F.filter(ahead, lambda s: s.isNotNull())),
        2**31 - 1,
        lambda reached, s: F.when(fixed(s), F.least(reached, s["start"])).otherwise(reached),
        lambda s, reached: F.when(fixed(s) | (s["end"] <= reached), s),
    )
    return F.filter(behind, lambda s: s.isNotNull())


def looks_random(value: Column) -> Column:
    """Digits among letters of both cases, as generated keys have and words don't."""
    return value.rlike("[0-9]") & value.rlike("[a-z]") & value.rlike("[A-Z]")


def scan_secrets(docs: DataFrame, owner: Column, repository: Column) -> DataFrame:
    """Find credential-like spans in every document and tell live-looking ones from copied examples.

    `docs` has doc_id and text; `owner` and `repository` say who holds a document. Every value is counted
    over the whole corpus by distinct owners and repositories. Spans of the fixed shapes always stay; a long
    opaque word is added if only one owner has it. Returns doc_id and `spans`, an array of structs of start,
    end, rank (order of kinds), kind, owners and repositories, sorted by position.

    A null text counts as an empty one. A null owner counts as one owner, a null repository as one
    repository. Repeated rows are scanned and returned each.
    """
    text = F.coalesce("text", F.lit(""))
    base = [find_spans(text, shape, rank) for rank, shape in enumerate(SHAPES)]
    opaque = F.filter(find_spans(text, OPAQUE, len(SHAPES)), lambda s: looks_random(s["value"]))
    scanned = docs.select(
        F.monotonically_increasing_id().alias("row_no"),
        "doc_id",
        F.coalesce(owner.cast("string"), F.lit("")).alias("owner"),
        F.coalesce(repository.cast("string"), F.lit("")).alias("repository"),
        F.concat(*base).alias("base"),
        opaque.alias("opaque"),
    )
    both = F.concat("base", "opaque")
    spans = F.transform(
        F.when(F.size("opaque") > 0, without_overlaps(both)).otherwise(F.col("base")),
        lambda s: F.struct(s["start"], s["end"], s["rank"], s["kind"], F.xxhash64(s["value"]).alias("value")),
    )
    scanned = stored(scanned.select("row_no", "doc_id", "owner", "repository", spans.alias("spans")), "spans")

    held = scanned.select("row_no", "owner", "repository", F.explode("spans").alias("s"))
    held = held.select("row_no", "owner", "repository", "s.*")
    places = held.select("value", "owner", "repository").distinct()
    spread = (
        places.groupBy("value", "owner")
        .agg(F.count("*").alias("repositories"))
        .groupBy("value")
        .agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    )
    judged = (
        held.join(spread, "value")
        .filter((F.col("rank") < len(SHAPES)) | (F.col("owners") == 1))
        .groupBy("row_no")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("start", "rank", "end", "kind", "owners", "repositories"))
            ).alias("spans")
        )
    )
    none = F.array().cast(judged.schema["spans"].dataType)
    return (
        scanned.select("row_no", "doc_id")
        .join(judged, "row_no", "left")
        .select("doc_id", F.coalesce("spans", none).alias("spans"))
    )


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: spans of each kind, a digest of the fixed shapes' spans, and all spans as text.

    A document's source is its owner, and each language of a source one of its repositories. `n_live` counts
    spans whose value a single owner holds, `n_copied` those found with several owners.
    """
    found = scan_secrets(docs, F.col("source"), F.concat_ws("/", "source", "lang"))
    base = F.filter("spans", lambda s: s["rank"] < len(SHAPES))

    def text(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(condition) -> Column:
        return F.size(F.filter("spans", condition)).cast("long")

    def of_kind(kind: str) -> Column:
        return count(lambda s: s["kind"] == kind)

    return found.select(
        "doc_id",
        *[of_kind(shape.kind).alias(f"n_{shape.kind}") for shape in SHAPES],
        F.sha2(text(base).cast("binary"), 256).alias("base_sha256"),
        text(F.col("spans")).alias("spans"),
        count(lambda s: s["owners"] == 1).alias("n_live"),
        count(lambda s: s["owners"] > 1).alias("n_copied"),
    )
