"""Pseudonymise PII with realistic, key-derived surrogates, using only DataFrame functions.

All mentions of an entity across the corpus map to one surrogate, formatted to match each mention,
and distinct entities get distinct surrogates. A surrogate is generated from an HMAC of the entity,
and regenerated if it collides with a real entity in the corpus or an assigned surrogate. Given names
instead use a keyed cyclic permutation of the known names of the same gender and script, which is
one-to-one by construction.
"""

import hashlib
import hmac
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    flatten,
    format_string,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    str_to_map,
    struct,
    transform,
    unhex,
    upper,
    when,
)

from tillcast.errors import InputError
from tillcast.llm.entities import (
    FAMILY_NAME,
    GIVEN_NAME,
    GIVEN_NAMES,
    ENTITY_KINDS,
    PERSON,
    DeterministicRandom,
    EntityKind,
    interleave,
)
from tillcast.llm.frames import let, null_to_empty, temp_column_name, with_lookup
from tillcast.llm.names import SCRIPTS
from tillcast.sources.scratch import checkpoint

STRUCTURED_PATTERN = "|".join(kind.pattern for kind in ENTITY_KINDS if kind.pattern)
REDRAWS, MAX_ROUNDS = 8, 64


def replace_entities(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Pseudonymise each full text, and add ``n_entities`` and the replaced ``entity_kinds`` in text order.

    Detects e-mail addresses, telephone, card, bank account and social security numbers, IP addresses,
    and names that start with a known given name or follow a title. The parts of a detected name are
    also replaced where they appear alone in the same text. Digits without separators count as a card
    only if the check digit is valid. Numbers formatted as a card or account skip this check, since a
    mistyped number is still PII. Surrogates always have valid check digits.

    Texts without entities, including null and empty ones, are unchanged. Only texts with a
    candidate match are shuffled.
    Values derived from ``key`` appear in query plans, so event logs are as sensitive as the key itself.
    """
    content = null_to_empty(text)
    is_candidate = (
        content.rlike("[0-9@:]") & content.rlike(STRUCTURED_PATTERN)
    ) | content.rlike(PERSON)
    row_id_col = temp_column_name()
    pattern_col = temp_column_name()
    edits_col = temp_column_name()
    temp_columns = {
        row_id_col: monotonically_increasing_id(),
        pattern_col: _mention_pattern(content),
    }
    candidate_docs = checkpoint(docs.filter(is_candidate).withColumns(temp_columns))

    matches = posexplode(regexp_extract_all(content, col(pattern_col), 0)).alias(
        "position", "mention"
    )
    mentions = candidate_docs.select(row_id_col, matches).withColumn(
        "kind", _classify_mention(col("mention"))
    )
    mentions = mentions.withColumn(
        "kind", when(~_is_false_positive(col("mention")), col("kind"))
    )
    mentions = checkpoint(
        mentions.withColumn(
            "value", _dispatch_by_kind(lambda kind: kind.normalise(col("mention")))
        )
    )
    entity_key = struct("kind", "value")
    surrogates = assign_surrogates(mentions.filter("kind IS NOT NULL"), key)
    surrogates = surrogates.select(
        entity_key.alias("key"), col("surrogate").alias("value")
    )

    passthrough = when(col("kind").isNull(), col("mention"))
    replacement = coalesce(
        _dispatch_by_kind(lambda kind: kind.write(col("mention"), col("surrogate"))),
        passthrough,
    )
    edits = with_lookup(mentions, entity_key, surrogates, "surrogate")
    edits = edits.select(
        row_id_col,
        struct("position", "kind", replacement.alias("written")).alias("edit"),
    )
    edits = edits.groupBy(row_id_col).agg(
        sort_array(collect_list("edit")).alias(edits_col)
    )
    kinds = array_compact(col(edits_col)["kind"])
    rewritten = candidate_docs.join(edits, row_id_col).withColumns(
        {
            text: interleave(
                split(content, col(pattern_col)), col(edits_col)["written"]
            ),
            "n_entities": size(kinds).cast("long"),
            "entity_kinds": kinds,
        }
    )
    defaults = {
        "n_entities": lit(0).cast("long"),
        "entity_kinds": array().cast("array<string>"),
    }
    return (
        docs.filter(~is_candidate)
        .withColumns(defaults)
        .union(rewritten.drop(row_id_col, pattern_col, edits_col))
    )


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Assign a ``surrogate`` to each distinct ``kind`` and normalised ``value``.

    On a collision, the smallest value keeps the surrogate and the others retry, so the result
    depends only on the key and the set of entities. Raises ``InputError`` if a format has too
    few unused values to give every entity a unique surrogate.
    """
    if not key:
        raise ValueError("the key must not be empty")
    entities = checkpoint(entities.select("kind", "value").distinct())
    is_given_name = col("kind") == GIVEN_NAME
    assigned = [
        entities.filter(is_given_name).withColumn(
            "surrogate", _given_name_mapping(key)[col("value")]
        )
    ]
    pending = entities.filter(~is_given_name)
    reserved = pending.select("kind", col("value").alias("surrogate"))
    digest = _hmac(key, concat_ws("\n", "kind", "value", "attempt"))
    surrogate = let(
        digest,
        lambda seed: _generate_surrogate(DeterministicRandom(seed, col("attempt"))),
    )
    for round_idx in range(MAX_ROUNDS):
        attempt_ids = sequence(
            lit(max((round_idx - 1) * REDRAWS + 1, 0)), lit(round_idx * REDRAWS)
        )
        attempts = pending.withColumn("attempt", explode(attempt_ids))
        available = checkpoint(attempts.withColumn("surrogate", surrogate)).join(
            reserved, ["kind", "surrogate"], "left_anti"
        )
        candidates = available.groupBy("kind", "value").agg(
            min_by("surrogate", "attempt").alias("surrogate")
        )
        accepted = checkpoint(
            candidates.groupBy("kind", "surrogate").agg(F.min("value").alias("value"))
        )
        assigned.append(accepted)
        pending = checkpoint(pending.join(accepted, ["kind", "value"], "left_anti"))
        if not pending.count():
            return reduce(DataFrame.unionByName, assigned)
        reserved = reserved.unionByName(accepted.drop("value"))
    raise InputError(
        f"too few free values are left to give every {pending.first().kind} a surrogate of its own"
    )


def _mention_pattern(text: Column) -> Column:
    """Build a per-row regex matching structured entities and each part of the person names in the text."""
    names = regexp_extract_all(text, lit(PERSON), 1)
    name_parts = array_join(
        array_distinct(flatten(transform(names, lambda name: split(name, "[ -]")))), "|"
    )

    def build_pattern(alternatives: Column) -> Column:
        name_pattern = format_string(
            r"(?=\p{Lu})(?<!\p{L})(?:%s|%s)(?!\p{L})", alternatives, upper(alternatives)
        )
        return concat_ws(
            "|", lit(STRUCTURED_PATTERN), when(alternatives != "", name_pattern)
        )

    return let(name_parts, build_pattern)


def _classify_mention(mention: Column) -> Column:
    structured = [
        when(mention.rlike(f"^(?:{kind.pattern})$"), kind.name)
        for kind in ENTITY_KINDS
        if kind.pattern
    ]
    given_name = when(
        lower(mention).rlike(f"^(?:{'|'.join(GIVEN_NAMES).lower()})$"), GIVEN_NAME
    )
    return coalesce(*structured, given_name, lit(FAMILY_NAME))


def _is_false_positive(mention: Column) -> Column:
    return _dispatch_by_kind(
        lambda kind: kind.harmless(mention) if kind.harmless else lit(False)
    )


def _dispatch_by_kind(build_expr: Callable[[EntityKind], Column | None]) -> Column:
    return coalesce(
        *[when(col("kind") == kind.name, build_expr(kind)) for kind in ENTITY_KINDS]
    )


def _generate_surrogate(rng: DeterministicRandom) -> Column:
    return _dispatch_by_kind(
        lambda kind: kind.invent(col("value"), rng) if kind.invent else None
    )


def _given_name_mapping(key: str) -> Column:
    """Map each given name to the next name of the same gender and script, in a key-derived cyclic order."""
    successors = {}
    for names in (
        pool.lower().split()
        for script in SCRIPTS
        for pool in (script.female, script.male)
    ):
        names.sort(key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256"))
        successors |= dict(zip(names, names[1:] + names[:1]))
    return str_to_map(
        lit(",".join(f"{name}:{successor}" for name, successor in successors.items()))
    )


def _hmac(key: str, message: Column) -> Column:
    """Compute the HMAC-SHA256 of ``message``, keyed with the SHA-256 digest of ``key``."""
    padded_key = hashlib.sha256(key.encode()).digest().ljust(64, b"\0")
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    return sha2(
        concat(outer_key, unhex(sha2(concat(inner_key, message.cast("binary")), 256))),
        256,
    )
