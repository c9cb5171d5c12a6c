"""Detect personal data (PII) with weak supervision, using only native DataFrame functions.

High-recall regexes extract candidates. Labeling functions vote on each one using format validation,
boundary checks, a gazetteer and the preceding context. Their accuracies are estimated from the votes over
the whole corpus, and a classifier trained on the resulting labels makes the final prediction. Valid email
addresses, IP addresses, card numbers and international phone numbers are always reported.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    inline_outer,
    least,
    left,
    length,
    lit,
    nvl,
    regexp_count,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tidemark.distributed.staging import spool
from tidemark.llm.corpus import DOCUMENT_KEY, document_key_columns, text_or_empty
from tidemark.llm.personal_forms import (
    PII_RECOGNIZERS,
    NON_PII_KEYWORDS,
    PiiRecognizer,
    make_vote,
)
from tidemark.llm.weak_supervision import (
    NO,
    SILENT,
    YES,
    WeakClassifier,
    train_from_votes,
)

LABELING_FUNCTIONS = ("form_vote", "edge_vote", "gazetteer_vote", "context_vote")
FEATURES = ("size", "parts", "opening")

# Number of characters before a candidate to search for context keywords.
_CONTEXT_CHARACTERS = 32


def find_personal_data(
    documents: DataFrame,
    classifier: WeakClassifier | None = None,
    *,
    threshold: float = 0.6,
) -> DataFrame:
    """Return each document's ``doc_id`` and the PII ``spans`` found in its full text.

    If no ``classifier`` is given, one is trained on these documents. It adds candidates with a probability
    of at least ``threshold``, unless they are contained in another span. Rule-based spans may overlap.

    Spans with the same start follow ``PII_RECOGNIZERS`` order. Null and empty texts have no spans, and text
    length is unlimited. Rows are deduplicated by id and text, a null id is treated as a regular id, and
    other columns are ignored. Empty input produces empty output.
    """
    votes_df = label_candidates(documents)
    if classifier is None:
        votes_df = spool(votes_df)
        classifier = train_span_classifier(votes_df)

    scored_df = votes_df.withColumn("score", classifier.probability())
    is_pii = col("by_rule") | (col("score") >= threshold)
    span_window = Window.partitionBy(*DOCUMENT_KEY).orderBy(
        "start", desc("end"), desc("by_rule"), "form"
    )
    prev_max_end = F.max(when(is_pii, col("end"))).over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = scored_df.withColumn(
        "reported", col("by_rule") | (is_pii & (col("end") > nvl(prev_max_end, lit(0))))
    )

    span = struct("kind", "start", "end", "by_rule", "score").alias("span")
    sorted_spans = sort_array(
        collect_list(when(col("reported"), struct("start", "form", span)))
    )
    return (
        flagged_df.groupBy(*DOCUMENT_KEY)
        .agg(sorted_spans["span"].alias("spans"))
        .select("doc_id", "spans")
    )


def train_span_classifier(votes_df: DataFrame) -> WeakClassifier:
    """Train a span classifier on the output of ``label_candidates``."""
    return train_from_votes(votes_df, LABELING_FUNCTIONS, "form", FEATURES)


def label_candidates(
    documents: DataFrame, recognizers: Sequence[PiiRecognizer] = PII_RECOGNIZERS
) -> DataFrame:
    """Return each candidate's offsets, ``LABELING_FUNCTIONS`` votes and ``FEATURES``, omitting the matched text.

    A document with no candidates produces one row with a null ``form``.
    """
    value = col("value")
    before = col("before")
    after = col("after")

    def dispatch_by_recognizer(
        get_expr: Callable[[PiiRecognizer], Column | str | bool],
    ) -> Column:
        return coalesce(
            *(
                when(col("form") == i, get_expr(recognizer))
                for i, recognizer in enumerate(recognizers)
            )
        )

    def is_preceded_by(keywords: str) -> Column:
        return before.rlike(rf"(?i)\b(?:{keywords})\b\W*(?:\w+\W+){{0,2}}$")

    is_embedded = before.rlike(r"[\p{L}\p{N}/_#$]\z") | after.rlike(
        r"^(?:[\p{L}\p{N}/_%]|[.,-][0-9])"
    )
    is_placeholder = value.rlike(r"^(\p{L}++) \1$|^\W*+([0-9])(?:\2|\W)*+$")
    boolean_votes = {
        "form_vote": dispatch_by_recognizer(
            lambda recognizer: recognizer.is_valid(value)
        ),
        "edge_vote": make_vote(speaks_against=is_embedded | is_placeholder),
        "gazetteer_vote": dispatch_by_recognizer(
            lambda recognizer: recognizer.is_listed(value)
        ),
        "context_vote": make_vote(
            dispatch_by_recognizer(lambda recognizer: is_preceded_by(recognizer.cues)),
            is_preceded_by(NON_PII_KEYWORDS),
        ),
    }
    votes = {
        name: nvl(vote.cast("int") * (YES - NO) + NO, lit(SILENT))
        for name, vote in boolean_votes.items()
    }
    features = {
        "size": least(length(value) / 6, lit(4)).cast("int"),
        "parts": least(regexp_count(value, lit(r"[\p{L}\p{N}]+")), lit(4)),
        "opening": when(before.rlike(r"[:=] *\z"), 2)
        .when(before.rlike(r"(?:^|[.!?\n]) *\z"), 1)
        .otherwise(0),
    }
    votes_df = _extract_candidates(documents, recognizers).withColumns(
        {
            **votes,
            **features,
            "kind": dispatch_by_recognizer(lambda recognizer: recognizer.kind),
        }
    )
    is_rule_match = dispatch_by_recognizer(lambda recognizer: recognizer.certain) & (
        col("form_vote") == YES
    )
    return votes_df.select(
        *DOCUMENT_KEY,
        "form",
        "kind",
        "start",
        "end",
        is_rule_match.alias("by_rule"),
        *LABELING_FUNCTIONS,
        *FEATURES,
    )


def _extract_candidates(
    documents: DataFrame, recognizers: Sequence[PiiRecognizer]
) -> DataFrame:
    """Return one row per regex match, with its ``value``, ``start``, ``end`` and the context ``before`` and ``after``.

    Spark returns a pattern's matches and the gaps between them, but not their offsets, so offsets are
    computed as running sums of the match and gap lengths.
    """
    texts_df = documents.select(*document_key_columns(), text_or_empty().alias("text"))
    patterns = {i: recognizer.pattern for i, recognizer in enumerate(recognizers)}
    matches = {
        f"matches_{i}": regexp_extract_all("text", lit(pattern), 0)
        for i, pattern in patterns.items()
    }
    gaps = {
        f"gaps_{i}": when(size(f"matches_{i}") > 0, split("text", pattern))
        for i, pattern in patterns.items()
    }

    def build_match_structs(recognizer_index: int) -> Column:
        # Pass the gaps to arrays_zip so they are evaluated once rather than once per match.
        gap_array = col(f"gaps_{recognizer_index}")
        match_count = size(f"matches_{recognizer_index}")
        before = F.slice(gap_array, 1, match_count).alias("before")
        after = F.slice(gap_array, 2, match_count).alias("after")
        match_structs = transform(
            arrays_zip(
                col(f"matches_{recognizer_index}").alias("value"), before, after
            ),
            lambda match, match_index: struct(
                lit(recognizer_index).alias("form"),
                match_index.alias("number"),
                match.value.alias("value"),
                (length(match.before) + length(match.value)).alias("advance"),
                right(match.before, lit(_CONTEXT_CHARACTERS)).alias("before"),
                left(match.after, lit(2)).alias("after"),
            ),
        )
        return nvl(match_structs, array())

    matches_df = texts_df.withColumns(matches).withColumns(gaps)
    matches_df = matches_df.select(
        *DOCUMENT_KEY, inline_outer(concat(*map(build_match_structs, patterns)))
    )
    end_offset = F.sum("advance").over(
        Window.partitionBy(*DOCUMENT_KEY, "form").orderBy("number")
    )
    candidates_df = (
        matches_df.repartition(*DOCUMENT_KEY).distinct().withColumn("end", end_offset)
    )
    return candidates_df.withColumn("start", col("end") - length("value"))
