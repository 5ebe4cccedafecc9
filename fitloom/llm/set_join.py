"""An exact containment join of many sets with a few templates (after Xiao et al. 2008), in built-in operations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    broadcast,
    ceil,
    col,
    collect_set,
    count,
    least,
    posexplode,
    size,
    sort_array,
)

from fitloom.plans.bounded import collect_at_most, create_small_dataframe

MAX_TEMPLATE_TOKENS = 200_000


def containment_join(
    members: DataFrame, by: Sequence[str], templates: DataFrame, percent: int
) -> DataFrame:
    """Every set and template such that the set holds at least ``percent`` of the template's distinct tokens.

    ``members`` has a row per set ``by`` and text ``token``, and ``templates`` a row per ``template`` and ``token``;
    repeats and null tokens do not count. The templates are checked for size and broadcast. The sets are shuffled
    once, by their own key, so a frequent token burdens no task. The result has ``by``, ``template`` and
    ``containment``.

    Tokens are put in order of their frequency in all sets, rarest first. Three filters then rule out pairs that
    cannot reach the ``needed`` overlap, and the remaining pairs are counted exactly.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must lie in (0, 100]")
    ranks = broadcast(_rank_tokens_by_frequency(members, templates))
    wanted = _collect_token_ranks(templates, ["template"], ranks, "wanted")
    wanted = wanted.withColumn(
        "needed", ceil(size("wanted") * percent / 100).cast("int")
    )
    n_held, needed = size("held"), col("needed")

    # Prefix filter: a sufficient overlap starts before the last ``needed - 1`` tokens of both sides.
    prefix = posexplode(F.slice("wanted", 1, size("wanted") - needed + 1)).alias(
        "wanted_at", "rank"
    )
    index = wanted.select(
        "template", "needed", size("wanted").alias("n_wanted"), prefix
    )
    probes = _collect_token_ranks(members, by, ranks, "held").select(
        "*", posexplode("held").alias("held_at", "rank")
    )
    is_long_enough = n_held >= needed
    is_in_prefix = col("held_at") <= n_held - needed
    hits = probes.join(broadcast(index), "rank").filter(is_long_enough & is_in_prefix)

    # Positional filter: beyond the last hit, a pair can share no more than the shorter of the two remainders.
    remainder = least(n_held - col("held_at"), col("n_wanted") - col("wanted_at")) - 1
    pairs = hits.groupBy(*by, "held", "template", "needed").agg(
        (count("*") + F.min(remainder)).alias("at_most")
    )
    candidates = pairs.filter(col("at_most") >= needed).join(
        broadcast(wanted), ["template", "needed"]
    )

    overlap = size(array_intersect("held", "wanted"))
    share = (overlap / size("wanted")).alias("containment")
    return candidates.filter(overlap >= needed).select(*by, "template", share)


def _rank_tokens_by_frequency(members: DataFrame, templates: DataFrame) -> DataFrame:
    """The templates' tokens, numbered from the rarest. No other token can add to an overlap."""
    rows = collect_at_most(
        templates.select("token").dropna(), MAX_TEMPLATE_TOKENS, "template tokens"
    )
    tokens = sorted({token for (token,) in rows})
    known = create_small_dataframe(members.sparkSession, zip(tokens), "token string")
    counts = dict(
        members.join(broadcast(known), "token").groupBy("token").count().collect()
    )
    ordered = sorted(tokens, key=lambda token: counts.get(token, 0))
    return create_small_dataframe(
        members.sparkSession, enumerate(ordered), "rank int, token string"
    )


def _collect_token_ranks(
    members: DataFrame, by: Sequence[str], ranks: DataFrame, name: str
) -> DataFrame:
    ranked = members.select(*by, "token").join(ranks, "token")
    return ranked.groupBy(*by).agg(sort_array(collect_set("rank")).alias(name))
