"""Secret scan with corpus-wide ownership frequency, in DataFrame expressions throughout.

Fixed patterns find assigned passwords, access keys and hex strings.  Beside them, any long
word of letters and digits is a candidate.  The corpus decides on those: a string that many
owners hold, or many repositories of different owners, is a copied example; one that stays
with its owner looks live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airpulse.functions.ordering import checkpoint_dir

#: Patterns in the order in which their spans are listed, the group that is the secret, its least length.
KINDS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
    "owned": (r"[A-Za-z0-9+/_-]{20,}", 0, 20),
}
BASE = ("assign", "access", "hex")
#: A string is a copied example from this many distinct owners on, or repositories if they have several owners.
OWNERS = 3
REPOSITORIES = 10
#: What looks drawn at random: a long run without separators in which letters stand between digits.
#: Words joined by dashes or slashes, and words with a number or date behind them, don't.
RANDOM = r"(?=[A-Za-z0-9+]{16})[A-Za-z+]*[0-9]+[A-Za-z+]+[0-9]"
#: Matches of a text that are placed together; lists grow by copying, so they are kept short.
BLOCK = 256

SPAN = "struct<start:int,rank:int,end:int,hash:bigint>"


def spans(text: Column, kind: str) -> Column:
    """Leftmost non-overlapping matches of a kind: array of (start, rank, end, hash), in code points.

    The text between the matches and the matches themselves add up to their places.
    """
    pattern, group, least = KINDS[kind]
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("all"), F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("secret")
    )
    none = F.array().cast(f"array<{SPAN}>")

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["all"]), F.lit(0))
        found = F.struct(start.alias("start"), F.lit(list(KINDS).index(kind)).alias("rank"), end.alias("end"), F.xxhash64(part["secret"]).alias("hash"))
        good = F.length(part["secret"]) >= least
        if kind == "owned":
            good &= part["secret"].rlike(RANDOM)
        return F.struct(end.alias("at"), F.when(good, F.concat(state["found"], F.array(found))).otherwise(state["found"]).alias("found"))

    def add_block(state: Column, block: Column) -> Column:
        inner = F.aggregate(block, F.struct(state["at"].alias("at"), none.alias("found")), add)
        return F.transform(F.array(inner), lambda x: F.struct(x["at"].alias("at"), F.concat(state["found"], F.array(x["found"])).alias("found")))[0]

    def placed(parts: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.size(parts) - 1, F.lit(BLOCK)), lambda i: F.slice(parts, i + 1, BLOCK))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{SPAN}>>").alias("found"))
        return F.flatten(F.aggregate(blocks, start, add_block, lambda state: state["found"]))

    return F.when(text.rlike(pattern), F.transform(F.array(parts), placed)[0]).otherwise(none)


def _listed(found: Column) -> Column:
    """Spans as kind:start:end, by start and then kind, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(found), lambda s: F.concat_ws(":", names[s["rank"]], s["start"], s["end"])), ",")


def scan_secrets(docs: DataFrame, owner: str = "source", repository: str | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_owned, n_copied.

    ``spans`` lists the matches of the fixed patterns, then as kind ``owned`` the candidates
    that stay with their owner and overlap no fixed match.  ``n_copied`` counts the fixed
    matches whose secret is a widely copied example; they stay listed.  Distinct owners and
    repositories are counted over all rows; a repository belongs to its owner, and null ones
    count as one each.  Without a ``repository`` column the owners alone decide.  A null text
    is an empty one and has no spans; repeated rows count as rows of their own; an empty table
    gives no rows.  The time for a text grows with its matches, however many there are.
    """
    checkpoint_dir(docs.sparkSession)
    body = F.coalesce(F.col(text), F.lit(""))
    project = F.col(repository) if repository else F.lit(None)
    table = docs.select(F.col(doc_id).alias("doc_id"), F.col(owner).cast("string").alias("owner"), project.cast("string").alias("repository"), body.alias("body"))
    found = F.concat(*[spans(F.col("body"), k) for k in KINDS])
    table = table.select("doc_id", "owner", "repository", F.monotonically_increasing_id().alias("row"), found.alias("found")).checkpoint()

    # A candidate overlaps a fixed match if one that starts before it ends later, or the next one starts inside it.
    each, fixed = table.select("row", "owner", "repository", F.inline("found")), F.col("rank") < len(BASE)
    text_order, reverse = Window.partitionBy("row").orderBy("start", "rank"), Window.partitionBy("row").orderBy(F.desc("start"), F.desc("rank"))
    each = each.withColumn("covered", F.max(F.when(fixed, F.col("end"))).over(text_order.rowsBetween(Window.unboundedPreceding, 0)))
    each = each.withColumn("next", F.min(F.when(fixed, F.col("start"))).over(reverse.rowsBetween(Window.unboundedPreceding, 0)))
    overlaps = F.coalesce(F.col("covered") > F.col("start"), F.lit(False)) | F.coalesce(F.col("next") < F.col("end"), F.lit(False))
    each = each.where(fixed | ~overlaps).drop("covered", "next")

    homes = each.groupBy("hash", "owner", "repository").agg(F.lit(1).alias("one")).groupBy("hash", "owner").agg(F.count(F.lit(1)).alias("repositories"))
    wide = homes.groupBy("hash").agg(F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories"))
    wide = wide.where((F.col("owners") >= OWNERS) | (F.col("owners") > 1) & (F.col("repositories") >= REPOSITORIES)).select("hash", F.lit(True).alias("copied"))
    span, single = F.struct("start", "rank", "end"), F.col("copied").isNull()
    per_text = each.join(wide, "hash", "left").groupBy("row").agg(
        *[F.count_if(F.col("rank") == i).alias(f"n_{k}") for i, k in enumerate(BASE)],
        F.collect_list(F.when(fixed, span)).alias("base"), F.collect_list(F.when(fixed | single, span)).alias("spans"),
        F.count_if(~fixed & single).alias("n_owned"), F.count_if(fixed & ~single).alias("n_copied"),
    )
    out = table.select("row", "doc_id").join(per_text, "row", "left")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    listed = lambda name: F.coalesce(_listed(F.col(name)), F.lit(""))
    return out.select(
        "doc_id", *[count(f"n_{k}") for k in BASE], F.sha2(listed("base").cast("binary"), 256).alias("base_sha256"),
        listed("spans").alias("spans"), count("n_owned"), count("n_copied"),
    )
