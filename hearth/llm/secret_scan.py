"""Secrets in texts: credential patterns, and keys that only one owner uses.

Three patterns find credentials by their form alone.  Beyond them, any long key-like string is a candidate, and how
widely it is copied over the corpus decides: example keys from manuals turn up with many
owners and in many repositories, a live credential stays with its owner, however often that owner repeats it.
Copies of a text say nothing new about the keys in it and count once.
All of it is column expressions, joins and aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.session import checkpoint_root

#: Kind, pattern, the group that has to be long enough, and its least length; ties at one place are listed in this order.
CREDENTIALS = (
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]+", 0, 16),
)

#: A candidate has letters and digits and this many characters; it counts as owned with one known owner, or with so many owners and repositories at most.
KEY_LENGTH, MAX_OWNERS, MAX_REPOSITORIES = 20, 1, 3

_KEY = rf"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*[0-9])(?=[0-9_+/-]*[A-Za-z])[A-Za-z0-9_+/-]{{{KEY_LENGTH},}}"

#: Runs too short for their kind are passed over inside the pattern where that finds the same matches.
_QUICK = {"access": r"AKIA[A-Z0-9]{14,}", "hex": r"[0-9a-f]{16,}"}

_SPANS = "array<struct<start:bigint,rank:int,end:bigint,kind:string,owners:bigint,repositories:bigint,after:bigint>>"

#: Texts are masked in blocks of this many characters.
_BLOCK = 1024


def _matches(text: Column, pattern: str) -> Column:
    """All matches in order, each with the number of characters since the one before; linear in the text."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.transform(F.split(text, pattern, -1), F.length)
    return F.when(F.size(found) > 0, F.arrays_zip(between.alias("skipped"), found.alias("match")))


def find_spans(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds ``found``, the matches of each pattern and the key-like candidates, to the rows of ``docs``; null without any."""
    text = F.col(text_col)
    kinds = [(kind, _QUICK.get(kind, pattern)) for kind, pattern, _, _ in CREDENTIALS] + [("owned", _KEY)]
    return docs.select("*", *(_matches(text, pattern).alias(f"_{kind}") for kind, pattern in kinds))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repository_col: str = "doc_id", owner_col: str = "source",
                 max_owners: int = MAX_OWNERS, max_repositories: int = MAX_REPOSITORIES) -> DataFrame:
    """One row per row of ``docs``: ``id_col`` and ``spans``, an array of ``(start, rank, end, kind, owners, repositories, after)`` by start and kind.

    ``start`` and ``end`` count code points, the end exclusive; ``after`` is where the spans before it have ended.  Kinds are those of ``CREDENTIALS`` and ``owned``: a key-like string
    outside their spans, held by a single known owner, or by at most ``max_owners`` owners and ``max_repositories`` repositories.  ``owners`` and
    ``repositories`` tell of every span how widely it is used, so that examples can be told from live credentials.  They are counted over
    distinct texts: equal texts count for one owner and repository, and one owner who has all the texts is the only one.
    Null and empty texts have an empty array.  Null or empty owners or repositories count as one more of them, though not as a known owner.  Repeated rows are scanned
    each; other columns are left out, so their names cannot clash.
    """
    checkpoint_root(docs.sparkSession)
    kinds = [c[0] for c in CREDENTIALS] + ["owned"]
    named = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(repository_col).cast("string"), F.lit("")).alias("repository"),
                        F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("owner"), F.col(text_col).alias("text"))
    rows = find_spans(named).withColumn("copy", F.xxhash64("text")).drop("text").withColumn("row", F.monotonically_increasing_id()).checkpoint()
    pieces = rows.select("row", "repository", "owner", "copy", F.explode(F.array(*(
        F.struct(F.lit(i).alias("rank"), F.col(f"_{k}").alias("found")) for i, k in enumerate(kinds)))).alias("k")).where("k.found is not null").select(
        "row", "repository", "owner", "copy", "k.rank", F.posexplode("k.found").alias("at", "piece")).where("piece.match is not null")
    size = F.length("piece.match")
    spans = pieces.select("row", "repository", "owner", "copy", "rank", size.alias("size"), F.col("piece.match").alias("match"), F.expr(
        "sum(piece.skipped + length(piece.match)) over (partition by row, rank order by at)").alias("end"))
    long_enough = F.lit(True)
    for i, (_, pattern, group, least) in enumerate(CREDENTIALS):
        long_enough = F.when(F.col("rank") == i, F.length(F.regexp_extract("match", pattern, group)) >= least).otherwise(long_enough)
    spans = spans.where(long_enough).select(
        "row", "repository", "owner", "copy", "rank", (F.col("end") - F.col("size")).alias("start"), "end", F.xxhash64("match").alias("digest")).checkpoint()
    texts = spans.groupBy("digest", "copy").agg(F.min(F.struct("owner", "repository")).alias("first")).select("digest", "first.*")
    counts = texts.groupBy("digest", "owner", "repository").agg(F.count("*").alias("texts")).groupBy("digest", "owner").agg(
        F.count("*").alias("n"), F.sum("texts").alias("texts")).groupBy("digest").agg(
        F.count("*").alias("owners"), F.sum("n").alias("repositories"), F.sum("texts").alias("texts"))
    held = spans.select("digest", "owner", "copy").distinct().groupBy("digest", "owner").agg(F.count("*").alias("n")).groupBy("digest").agg(
        F.max("n").alias("most"), F.max(F.when(F.col("owner") != "", F.col("n"))).alias("most_named"))
    spread = counts.join(held, "digest").select(
        "digest", F.when(F.col("most") == F.col("texts"), F.lit(1).cast("long")).otherwise(F.col("owners")).alias("owners"), "repositories",
        F.coalesce(F.col("most_named") == F.col("texts"), F.lit(False)).alias("one_owner"))
    few = F.col("one_owner") | ((F.col("owners") <= max_owners) & (F.col("repositories") <= max_repositories))
    # What overlaps a span of a fixed kind is one of them already: running ends of those before, running starts of those behind.
    fixed, before = F.col("rank") < len(CREDENTIALS), Window.partitionBy("row").orderBy("start", "rank", "end")
    covered = F.max(F.when(fixed, F.col("end"))).over(before) > F.col("start")
    reached = F.min(F.when(fixed, F.col("start"))).over(Window.partitionBy("row").orderBy(F.desc("start"), F.desc("rank"), F.desc("end"))) < F.col("end")
    free = ~F.coalesce(covered, F.lit(False)) & ~F.coalesce(reached, F.lit(False))
    kept = spans.join(spread, "digest").where(fixed | few).withColumn("free", free).where(fixed | F.col("free"))
    after = F.coalesce(F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0).cast("long"))
    of_row = kept.withColumn("after", after).groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
        "start", "rank", "end", F.element_at(F.array(*map(F.lit, kinds)), F.col("rank") + 1).alias("kind"), "owners", "repositories", "after"))).alias("spans"))
    return rows.select("row", F.col("id").alias(id_col)).join(of_row, "row", "left").select(
        id_col, F.coalesce("spans", F.array().cast(_SPANS)).alias("spans"))


def redact(text: str | Column, spans: str | Column, mark: str = "[secret]") -> Column:
    """The text with every span of :func:`scan_secrets` replaced by ``mark``; overlapping spans become one.

    The text is cut into blocks once, and what lies between two spans is put together from these, so the work grows with the text and not with its square.
    """
    text, spans = (F.col(c) if isinstance(c, str) else c for c in (text, spans))

    def masked(blocks: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            first, last = ((at / _BLOCK).cast("int") for at in (start, end))
            begin, stop = ((at % _BLOCK).cast("int") for at in (start, end))
            head = F.coalesce(F.get(blocks, first), F.lit(""))
            tail = F.substring(F.coalesce(F.get(blocks, last), F.lit("")), F.lit(1), stop)
            return F.when(first == last, F.substring(head, begin + 1, stop - begin)).otherwise(F.concat(
                F.substring(head, begin + 1, F.lit(_BLOCK)), F.array_join(F.slice(blocks, first + 2, F.greatest(last - first - 1, F.lit(0))), ""), tail))

        parts = F.transform(spans, lambda s: F.when(s["start"] >= s["after"], F.concat(between(s["after"], s["start"]), F.lit(mark))).otherwise(""))
        end = F.greatest(F.element_at(spans, -1)["after"], F.element_at(spans, -1)["end"])
        return F.concat(F.array_join(parts, ""), between(end, F.length(text).cast("long")))

    blocks = F.array(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK}}}"), F.lit(0)))  # in an array, so that they are made once for all spans
    return F.when(F.size(spans) > 0, F.get(F.transform(blocks, masked), 0)).otherwise(text)
