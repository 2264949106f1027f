"""Replace PII with consistent surrogates, using only built-in Spark functions.

``pii_entities`` detects email addresses, phone, card, account and social security numbers, IP
addresses, credentials and person names; ``pii_surrogates`` generates realistic replacements.
Across the corpus, all mentions of an entity get the same surrogate, distinct entities get distinct
surrogates, and no surrogate equals the real value of any entity. Documents without PII are never
shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    zip_with,
)

from cardsignal.llm import pii_entities, pii_surrogates
from cardsignal.llm.person_mentions import extract_name_words
from cardsignal.llm.scratch import Scratch
from cardsignal.llm.skew import join_skewed, get_num_tasks
from cardsignal.session import cut_lineage

# Each proposal computes one digest per character, so even a few thousand justify a task.
PROPOSALS_PER_TASK = 2000

# Only IPv4 surrogates cannot grow in length, so only their value space can be exhausted.
MAX_ATTEMPTS = 4096


def replace_pii(docs: DataFrame, key: str) -> DataFrame:
    """Replace PII in ``text`` with surrogates and add the replacement count as ``n_replaced``.

    The result is deterministic for a given key and corpus. Anyone with the key can test guesses at
    the real values. The key is sent to executors as data, so it never appears in a query plan.

    Texts are searched without truncation, and all other content is preserved. Null and empty texts
    are unchanged. Every row is returned once, regardless of its ids. Other columns pass through,
    except that an existing ``n_replaced`` is overwritten. Empty input gives empty output.
    """
    has_pii = pii_entities.has_mention(col("text"))
    pii_docs = cut_lineage(
        docs.filter(has_pii).select(
            monotonically_increasing_id().alias("serial"),
            struct("*").alias("row"),
            extract_name_words(col("text")).alias("names"),
        )
    )
    with Scratch(docs.sparkSession) as scratch:
        mentions = scratch.keep(_extract_mentions(pii_docs))
        surrogates = assign_surrogates(mentions.select("kind", "entity"), key, scratch)
        formatted_surrogate = pii_surrogates.format_surrogate(
            col("kind"), col("value"), col("surrogate")
        )
        replacement = struct("place", concat("cue", formatted_surrogate).alias("text"))
        replacements = cut_lineage(
            join_skewed(mentions, surrogates, "entity")
            .select("serial", replacement.alias("new"))
            .groupBy("serial")
            .agg(sort_array(collect_list("new"))["text"].alias("replacements"))
        )

    non_pii_segments = split(
        "row.text", pii_entities.build_mention_pattern(col("names"))
    )
    parts = zip_with(
        non_pii_segments,
        "replacements",
        lambda segment, new_text: concat_ws("", segment, new_text),
    )
    row = col("row").withField("text", array_join(parts, ""))
    rewritten_docs = (
        pii_docs.join(replacements, "serial", "left")
        .withColumn("replacements", coalesce("replacements", array()))
        .select(row.withField("n_replaced", size("replacements")).alias("row"))
    )
    non_pii_docs = docs.filter(~has_pii).withColumn("n_replaced", lit(0))
    return non_pii_docs.union(rewritten_docs.select("row.*"))


def assign_surrogates(entities: DataFrame, key: str, scratch: Scratch) -> DataFrame:
    """Assign each distinct ``entity`` a unique ``surrogate`` that equals no real entity.

    Each round proposes twice as many surrogates per unassigned entity as the previous round.
    Collisions on an unused surrogate are resolved by earliest attempt, then by smallest entity.
    Each entity gets its earliest remaining proposal.
    """
    unassigned = scratch.keep(
        entities.groupBy("entity").agg(F.min("kind").alias("kind"))
    )
    real_values = unassigned.select(col("entity").alias("surrogate"))
    assigned = unassigned.select("entity", col("entity").alias("surrogate")).limit(0)
    padded_key = pii_surrogates.pad_hmac_key(entities.sparkSession, key)
    proposal = pii_surrogates.propose_surrogate(
        *map(col, ("key", "kind", "entity", "attempt"))
    )
    num_attempts = 0
    while num_unassigned := unassigned.count():
        if num_attempts > MAX_ATTEMPTS:
            raise ValueError(
                f"No free surrogate is left for {num_unassigned} entities."
            )
        num_tasks = get_num_tasks(
            unassigned, num_unassigned * (num_attempts + 2) // PROPOSALS_PER_TASK
        )
        attempts = explode(sequence(lit(num_attempts), lit(2 * num_attempts + 1)))
        newly_assigned = scratch.keep(
            unassigned.withColumn("attempt", attempts)
            .repartition(num_tasks, "entity")
            .withColumn("key", padded_key)
            .select("entity", "attempt", explode(array(proposal)).alias("surrogate"))
            .groupBy("surrogate")
            .agg(F.min(struct("attempt", "entity")).alias("winner"))
            .join(
                real_values.union(assigned.select("surrogate")),
                "surrogate",
                "left_anti",
            )
            .groupBy("winner.entity")
            .agg(min_by("surrogate", "winner.attempt").alias("surrogate"))
        )
        assigned = assigned.union(newly_assigned)
        num_attempts = 2 * num_attempts + 2
        unassigned = scratch.keep(
            unassigned.join(newly_assigned, "entity", "left_anti")
        )
    return assigned


def _extract_mentions(pii_docs: DataFrame) -> DataFrame:
    """Extract each mention with its index (``place``), ``cue``, ``value``, ``kind`` and ``entity``."""
    names, mention = col("names"), col("mention")
    matches = regexp_extract_all(
        "row.text", pii_entities.build_mention_pattern(names), 0
    )
    parsed_mentions = transform(
        matches,
        lambda text: pii_entities.parse_mention(text, names).withField("mention", text),
    )
    return (
        pii_docs.select("serial", posexplode(parsed_mentions).alias("place", "read"))
        .select("serial", "place", "read.*")
        .select(
            "serial",
            "place",
            "kind",
            "value",
            left(mention, length(mention) - length("value")).alias("cue"),
            pii_entities.canonicalize(col("kind"), col("value")).alias("entity"),
        )
    )
