"""Information-theoretic sanitisation (Sánchez and Batet, 2016), with built-in functions only.

Masking an identifier is not enough if the words around it give it away. An *entity* c, such as one
e-mail address, carries IC(c) = -log p(c) of information, and a term t reveals PMI(c; t) =
log p(c, t) / (p(c) p(t)) of that. The probabilities are shares of all documents in the corpus.

In a document that mentions an entity, a word whose *disclosure* PMI / IC reaches the threshold is
generalised to its first letters, or removed if even those reach it. Documents without identifiers
are never changed, and never shuffled.

A *directory*, a document with many entities, is not counted as each of them with each of its words.
Entities in the same directories share one count of these words, to which each adds what it meets
elsewhere. A word that they meet nowhere else discloses most of the rarest, so that one decides.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayline.llm.arrays import let, prefix_scan, binary_search_steps, sorted_contains
from stayline.llm.corpus import WORD_PATTERN, doc_id, row_key, text_or_empty, words
from stayline.llm.identifiers import (
    IDENTIFIER_TYPES,
    find_identifiers,
    find_match_spans,
)
from stayline.operators.joins import prepare_lookup, lookup_join, salted_join
from stayline.sources.scratch import materialise, store

DIRECTORY_SIZE = 8

_BLOCK_SIZE = 256
_SUBJECT_COLUMNS = ("subject", "listing", "with_subject")


@dataclass(frozen=True)
class SanitisationPolicy:
    """How much a term may reveal.

    At a disclosure of 1, the term never occurs without the entity, be that in a single document.
    A generalised word keeps ``stem_letters``.
    """

    max_disclosure: float = 0.9
    stem_letters: int = 3

    def term(self, word: Column) -> Column:
        """A hash that stands for the word in any case."""
        return F.xxhash64(F.lower(word))

    def generalised(self, word: Column) -> Column:
        """What is left of a word; one that is too short to lose anything stays itself."""
        stem = F.concat(F.left(word, F.lit(self.stem_letters)), F.lit("*"))
        return F.when(F.length(word) > self.stem_letters, stem).otherwise(word)

    def terms(self, text: Column) -> Column:
        """The distinct terms of a text: its words, and their generalisations."""

        def both(distinct: Column) -> Column:
            stems = F.transform(
                distinct, lambda word: self.term(self.generalised(word))
            )
            return F.array_union(F.transform(distinct, self.term), stems)

        return let(F.array_distinct(words(text)), both)


def _assign_subjects(exposed: DataFrame, directory_size: int) -> DataFrame:
    """For each document, the ``subjects`` that stand for its entities when words are counted.

    In a directory, all entities with the same ``listing``, or set of directories, are one subject,
    which has the number of documents of the rarest. Elsewhere, those with the same documents are.
    """

    def set_of(documents: Column) -> Column:
        total = F.sum(documents.cast("decimal(38, 0)"))
        return F.when(total.isNotNull(), F.xxhash64(total))

    entities = F.transform(
        "identifiers", lambda span: F.xxhash64(span.kind, span.value)
    )
    mentions = exposed.select(
        "row_key", F.array_distinct(entities).alias("entities")
    ).select(
        "row_key",
        (F.size("entities") >= directory_size).alias("in_directory"),
        F.explode("entities").alias("entity"),
    )
    document = F.xxhash64("row_key")
    spread = mentions.groupBy("entity").agg(
        set_of(document).alias("documents"),
        set_of(F.when(F.col("in_directory"), document)).alias("listing"),
        F.count("*").alias("with_entity"),
    )
    return (
        lookup_join(mentions, spread, ["entity"])
        .groupBy(
            "row_key",
            "listing",
            F.expr("if(in_directory, listing, documents) AS subject"),
        )
        .agg(F.min("with_entity").alias("with_subject"))
        .groupBy("row_key")
        .agg(F.collect_list(F.struct(*_SUBJECT_COLUMNS)).alias("subjects"))
    )


def find_co_occurrences(
    exposed: DataFrame, policy: SanitisationPolicy, directory_size: int
) -> DataFrame:
    """Each subject and ``term`` of each distinct row with ``identifiers``, and its ``copies``."""
    subjects = exposed.join(
        prepare_lookup(_assign_subjects(exposed, directory_size)), "row_key"
    )
    distinct = subjects.groupBy("row_key", "subjects", "text").agg(
        F.count("*").alias("copies")
    )
    terms = policy.terms(F.col("text")).alias("terms")
    return (
        materialise(distinct.select("row_key", "copies", "subjects", terms))
        .select("row_key", "copies", "terms", F.inline("subjects"))
        .select(
            "row_key", "copies", *_SUBJECT_COLUMNS, F.explode("terms").alias("term")
        )
    )


def _count_co_occurrences(pairs: DataFrame) -> DataFrame:
    """The subjects and terms that share any documents, with that number as ``with_both``."""
    counts = store(
        pairs.groupBy(*_SUBJECT_COLUMNS, "term").agg(F.sum("copies").alias("with_both"))
    )
    listed = counts.filter("subject = listing").selectExpr(
        "listing", "term", "with_both AS listed"
    )
    completed = (
        salted_join(
            counts.filter("subject <> listing"), listed, ["listing", "term"], "left"
        )
        .withColumn("with_both", F.expr("with_both + coalesce(listed, 0)"))
        .drop("listed")
    )
    complete = counts.filter("listing IS NULL OR subject = listing")
    return complete.unionByName(materialise(completed))


def _find_revealing_terms(
    texts: DataFrame, pairs: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """For each document that has any, the sorted terms ``revealing`` one of its entities."""
    together = _count_co_occurrences(pairs)
    everywhere = texts.select(F.explode(policy.terms(F.col("text"))).alias("term"))
    spread = everywhere.groupBy("term").agg(F.count("*").alias("with_term"))
    spread = spread.join(together.select("term").distinct(), "term", "left_semi")

    # An entity that every document mentions carries no information that a term could reveal.
    information = F.ln(texts.count() / F.col("with_subject"))
    revealed = information + F.ln(F.col("with_both") / F.col("with_term"))
    revealing = (
        lookup_join(together, spread, ["term"])
        .filter(F.try_divide(revealed, information) >= policy.max_disclosure)
        .selectExpr(
            "explode(array_compact(array(subject, listing))) AS subject", "term"
        )
    )
    return (
        lookup_join(pairs, revealing.distinct(), ["subject", "term"])
        .groupBy("row_key")
        .agg(F.sort_array(F.collect_set("term")).alias("revealing"))
    )


def _find_term_spans(policy: SanitisationPolicy) -> Column:
    """Spans, shaped like those of identifiers, for the words that are among ``revealing``."""
    revealing = F.col("revealing")

    def spans(steps: Column) -> Column:
        def reveals(word: Column) -> Column:
            return let(
                policy.term(word), lambda term: sorted_contains(revealing, steps, term)
            )

        def span(found: Column) -> Column:
            stem = policy.generalised(found.match)
            return F.struct(
                found.start.alias("start"),
                F.lit(len(IDENTIFIER_TYPES)).alias("rank"),
                found.end.alias("end"),
                F.lit("term").alias("kind"),
                F.when(~reveals(stem), stem).alias("value"),
            )

        all_words = find_match_spans(F.col("text"), WORD_PATTERN)
        return F.transform(
            F.filter(all_words, lambda found: reveals(found.match)), span
        )

    return F.when(
        revealing.isNotNull(), let(binary_search_steps(revealing), spans)
    ).otherwise(F.array())


def _with_replacements(spans: Column) -> Column:
    """Sorted spans with their ``replacement``, less the words that an identifier covers."""

    def finish(span: Column, reach: Column) -> Column:
        is_term = span.kind == "term"
        covered = span.end <= reach
        mask = F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))
        replacement = F.coalesce(F.when(covered, "").when(is_term, span.value), mask)
        fields = [span[name].alias(name) for name in ("kind", "start", "end")]
        return F.when(
            ~(is_term & covered), F.struct(*fields, replacement.alias("replacement"))
        )

    return F.array_compact(F.zip_with(spans, _running_max_ends(spans), finish))


def _running_max_ends(spans: Column) -> Column:
    """How far the spans before each span reach, and then how far they all do."""
    return prefix_scan(F.array_prepend(spans.end, 0), F.greatest)


def _apply_replacements(text: Column, spans: Column) -> Column:
    """The text is cut into blocks first, since ``substr`` always counts from its very start."""

    def splice(blocks: Column) -> Column:
        def piece(span: Column, reach: Column) -> Column:
            stop = F.coalesce(span.start, F.size(blocks) * _BLOCK_SIZE)
            length = F.greatest(F.lit(0), stop - reach)
            covering = F.slice(
                blocks,
                F.floor(reach / _BLOCK_SIZE) + 1,
                F.floor(length / _BLOCK_SIZE) + 2,
            )
            before = F.substr(
                F.array_join(covering, ""), reach % _BLOCK_SIZE + 1, length
            )
            return F.concat_ws("", before, span.replacement)

        return F.array_join(F.zip_with(spans, _running_max_ends(spans), piece), "")

    return let(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK_SIZE}}}"), 0), splice
    )


def sanitise(
    docs: DataFrame,
    policy: SanitisationPolicy = SanitisationPolicy(),
    directory_size: int = DIRECTORY_SIZE,
) -> DataFrame:
    """For every row: ``doc_id``, the sanitised ``text``, and the ``spans`` of the original.

    A span has a ``kind`` (that of an identifier, or ``term``), a ``start`` and ``end`` in code
    points, and the ``replacement`` that stands for it, which is empty if earlier spans cover it.
    Every row counts as a document, whatever its id, and so does each repeat of a row.

    ``directory_size``, the number of entities that makes a directory, changes no result.
    """
    texts = docs.select(doc_id(), F.make_valid_utf8(text_or_empty()).alias("text"))
    # A generator keeps the filters below from repeating the search.
    identifiers = F.explode(F.array(find_identifiers(F.col("text"))))
    searched = texts.select("*", row_key(), identifiers.alias("identifiers"))
    exposed = store(searched.filter("size(identifiers) > 0"))
    pairs = find_co_occurrences(exposed, policy, directory_size)

    spans = let(
        F.sort_array(F.concat("identifiers", _find_term_spans(policy))),
        _with_replacements,
    )
    changed = (
        exposed.join(
            prepare_lookup(_find_revealing_terms(texts, pairs, policy)),
            "row_key",
            "left",
        )
        .select("doc_id", "text", spans.alias("spans"))
        .withColumn("text", _apply_replacements(F.col("text"), F.col("spans")))
    )
    clean = searched.filter("size(identifiers) = 0").selectExpr(
        "doc_id", "text", "array() AS spans"
    )
    return changed.unionByName(clean)
