"""Secrets in texts, told from copied examples by who owns them.

Patterns find candidates. A credential that works belongs to one owner, while
an example key from a manual turns up with many. So all candidates of the
corpus are counted by the distinct owners and repositories that hold them.
Keys of a known form are always reported; long tokens of no known form only if
few owners have them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored

#: Kinds of known form with their pattern, the group that holds the secret, and its least length.
KNOWN_KINDS = {
    "assign": (
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
#: Any long run of key characters; it must hold letters and digits.
TOKEN = r"[A-Za-z0-9+/_-]{20,}"
#: More owners than this make a candidate a copied example.
MAX_OWNERS = 3


def candidates(docs: DataFrame, repository: str, owner: str, text: str) -> DataFrame:
    """One row per match: ``repository, owner, kind, start, end, secret``; places count characters from 0, ``end`` excluded."""
    kinds = {**KNOWN_KINDS, "token": (TOKEN, 0, 20)}
    found = []
    for kind, (pattern, _, _) in kinds.items():
        matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
        # What lies between the matches gives their places.
        gaps = F.transform(F.split(text, pattern, -1), F.length)
        found.append(F.when(F.regexp_like(text, F.lit(pattern)), F.struct(F.lit(kind).alias("kind"), matches.alias("matches"), gaps.alias("gaps"))))
    hits = docs.select(F.col(repository).alias("repository"), F.col(owner).alias("owner"), F.explode(F.array_compact(F.array(*found))).alias("hit"))
    rows = hits.select(
        "repository", "owner", "hit.kind", F.posexplode(F.arrays_zip("hit.matches", "hit.gaps")).alias("place", "pair")
    ).select("repository", "owner", "kind", "place", F.col("pair.matches").alias("match"), F.col("pair.gaps").alias("gap"))
    end = F.sum(F.col("gap") + F.length("match")).over(Window.partitionBy("repository", "kind").orderBy("place"))
    secret, long_enough = F.col("match"), F.lit(False)
    for kind, (pattern, group, least) in kinds.items():
        own = F.regexp_extract("match", pattern, group)
        secret = F.when(F.col("kind") == kind, own).otherwise(secret)
        long_enough = long_enough | ((F.col("kind") == kind) & (F.length(own) >= least))
    mixed = (F.col("kind") != "token") | (F.col("match").rlike("[0-9]") & F.col("match").rlike("[A-Za-z]"))
    return (
        rows.where("match IS NOT NULL")
        .withColumn("end", end)
        .where(long_enough & mixed)
        .select("repository", "owner", "kind", (F.col("end") - F.length("match")).alias("start"), "end", secret.alias("secret"))
    )


def scan_secrets(
    docs: DataFrame, repository: str = "doc_id", owner: str = "source", text: str = "text", max_owners: int = MAX_OWNERS
) -> DataFrame:
    """One row per secret: ``repository, kind, start, end, n_owners, n_repositories, live``.

    ``live`` marks secrets that at most ``max_owners`` owners hold. Long tokens
    of no known form are left out where they are not live or overlap a secret
    of a known form. A null or empty text has none; a null owner counts as one
    owner. ``repository`` must be unique.
    """
    finds = stored(candidates(docs, repository, owner, text).withColumn("secret", F.sha2("secret", 256)), "secret-candidates")
    owners = finds.groupBy("secret").agg(
        F.count_distinct(F.coalesce("owner", F.lit(""))).alias("n_owners"), F.count_distinct("repository").alias("n_repositories")
    )
    known = F.col("kind") != "token"
    in_text = Window.partitionBy("repository").orderBy("start", F.when(known, 0).otherwise(1))
    reached = F.max(F.when(known, F.col("end"))).over(in_text)
    following = F.min(F.when(known, F.col("start"))).over(in_text.rowsBetween(0, Window.unboundedFollowing))
    free = (F.coalesce(reached, F.lit(0)) <= F.col("start")) & (F.coalesce(following, F.col("end")) >= F.col("end"))
    return (
        finds.withColumn("free", known | free)
        .where("free")
        .join(owners, "secret")
        .withColumn("live", F.col("n_owners") <= max_owners)
        .where(known | F.col("live"))
        .select("repository", "kind", "start", "end", "n_owners", "n_repositories", "live")
    )


def joined_places(places: Column) -> Column:
    """The texts of ``places``, joined by commas; empty for none."""
    return F.coalesce(F.array_join(F.transform(places, lambda p: p["place"]), ","), F.lit(""))


def secret_digests(docs: DataFrame, secrets: DataFrame) -> DataFrame:
    """Per document, the number of secrets of each known kind, a digest of their places, and all places."""
    kinds = [*KNOWN_KINDS, "token"]
    rank = F.array_position(F.array(*map(F.lit, kinds)), F.col("kind"))
    place = F.struct("start", rank.alias("rank"), F.concat_ws(":", "kind", "start", "end").alias("place"))
    per_text = secrets.groupBy(F.col("repository").alias("doc_id")).agg(
        *(F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in KNOWN_KINDS),
        F.count_if("live").alias("n_live"),
        F.array_sort(F.collect_list(place)).alias("places"),
    )
    joined = docs.select("doc_id").join(per_text, "doc_id", "left")
    known = F.filter("places", lambda p: p["rank"] <= len(KNOWN_KINDS))
    return joined.select(
        "doc_id",
        *(F.coalesce(f"n_{k}", F.lit(0)).alias(f"n_{k}") for k in KNOWN_KINDS),
        F.sha2(joined_places(known), 256).alias("base_sha256"),
        joined_places(F.col("places")).alias("spans"),
        F.coalesce("n_live", F.lit(0)).alias("n_live"),
    )
