"""Detect personal data (PII) in text using only Spark built-in functions, with no shuffle.

A regex finds candidate spans, a validator such as a checksum verifies them, and context words raise or
lower the score. Every pattern runs in linear time and constant stack space, even on adversarial input.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_BOOST = 0.35
CONTEXT_PENALTY = 0.1

# Context words suggesting that a nearby number is not a personal identifier.
NEGATIVE_CONTEXT_WORDS = "version|isbn|serial|order|invoice|tracking|sample|dummy"


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one kind of personal data.

    `trigger` is a cheap prefilter regex that skips most texts. It must match every text that `pattern` matches.
    `supporting_words` is a regex alternation of the lowercase context words that boost `score`.
    """

    kind: str
    pattern: str
    trigger: str
    score: float
    supporting_words: str
    confirms: Callable[[Column], Column] = lambda match: F.lit(True)


def passes_luhn(digits: Column) -> Column:
    """Check whether a digit string ends in a valid Luhn check digit."""

    def luhn_term(digit: Column, position: Column) -> Column:
        value = F.ascii(digit) - ord("0")
        return (
            F.when(position % 2 == 0, value)
            .when(value > 4, 2 * value - 9)
            .otherwise(2 * value)
        )

    terms = F.transform(F.split(F.reverse(digits), ""), luhn_term)
    return F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """Check whether an IBAN without spaces has valid check digits (ISO 7064)."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        code = F.ascii(character)
        shifted = F.when(code >= ord("A"), remainder * 100 + code - ord("A") + 10)
        return shifted.otherwise(remainder * 10 + code - ord("0")) % 97

    rotated = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_card(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(14, 19) & passes_luhn(
        _extract_digits(match)
    )


def _is_iban(match: Column) -> Column:
    iban = F.replace(match, F.lit(" "))
    return F.length(iban).between(15, 34) & passes_mod_97(iban)


# The first five kinds score high enough to be reported in any context. The last three need supporting words.
RECOGNIZERS = (
    Recognizer(
        kind="email",
        # A match can only start at the end of the previous match or at the start of a run of address characters.
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        trigger="@",
        score=0.8,
        supporting_words="e-?mail|mailto|contact|correo|courriel",
    ),
    Recognizer(
        kind="ip",
        pattern=r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        trigger=r"[0-9]",
        score=0.65,
        supporting_words="ip|ipv4|address|host|server|client",
        confirms=lambda match: match.rlike(
            r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})(?:\.|$)){4}$"
        ),
    ),
    Recognizer(
        kind="card",
        pattern=r"[0-9](?:[ -]?[0-9])++",
        trigger="[0-9]",
        score=0.75,
        supporting_words="card|credit|debit|visa|mastercard|amex|karte|carte|tarjeta",
        confirms=_is_card,
    ),
    Recognizer(
        kind="phone",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        trigger="[0-9]",
        score=0.7,
        supporting_words="phone|tel|telephone|mobile|cell|call|fax|telefon|téléphone|teléfono",
        confirms=lambda match: F.length(_extract_digits(match)).between(10, 15),
    ),
    Recognizer(
        kind="iban",
        pattern=r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9][A-Z0-9]{0,2})?)(?!\w)",
        trigger="[0-9]",
        score=0.85,
        supporting_words="iban|bank|account|konto|compte|cuenta",
        confirms=_is_iban,
    ),
    Recognizer(
        kind="ssn",
        pattern=r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        trigger="[0-9]",
        score=0.4,
        supporting_words="ssn|social security|taxpayer",
        confirms=lambda match: ~match.rlike("^(?:000|666|9)|-00-|-0000"),
    ),
    Recognizer(
        kind="local_phone",
        pattern=r"(?=[(0-9])(?<![\w+(.-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        trigger="[0-9]",
        score=0.4,
        supporting_words="phone|tel|telephone|mobile|cell|call|fax",
    ),
    Recognizer(
        kind="secret",
        pattern=r"(?<![\w-])[\w-]{24,}+",
        trigger="[0-9]",
        score=0.3,
        supporting_words="token|secret|password|passwd|key|apikey|bearer",
        confirms=lambda match: match.rlike("[A-Za-z]")
        & (F.length(_extract_digits(match)) >= 3),
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add `spans` to `docs`: an array of (kind, start, end, score), with end-exclusive code point offsets.

    Matches of one kind are leftmost and non-overlapping, and a match that fails validation is not retried in
    a shorter form. Spans of different kinds may overlap. Spans are sorted by start offset, then by
    recognizer order. Null or empty text yields an empty array.
    """
    text = F.coalesce("text", F.lit(""))
    candidates = F.concat(
        *(
            _find_spans(text, recognizer, order)
            for order, recognizer in enumerate(recognizers)
        )
    )
    accepted_spans = F.sort_array(
        F.filter(candidates, lambda span: span["score"] >= min_score)
    )
    return docs.withColumn("spans", F.transform(accepted_spans, _to_output_span))


def _to_output_span(span: Column) -> Column:
    return F.struct(
        *(span[name].alias(name) for name in ("kind", "start", "end", "score"))
    )


def _find_spans(text: Column, recognizer: Recognizer, order: int) -> Column:
    """Return one recognizer's matches as spans. Matches that fail validation get a null score.

    Spark does not expose match offsets, so they are derived from the cumulative lengths of the matches and
    the gaps between them. The gaps also provide the context for scoring.
    """

    def build_spans(matches: Column, gaps: Column, ends: Column) -> Column:
        return F.transform(
            matches,
            lambda match, i: F.struct(
                (ends[i] - F.length(match)).alias("start"),
                F.lit(order).alias("order"),
                ends[i].alias("end"),
                F.lit(recognizer.kind).alias("kind"),
                F.when(
                    recognizer.confirms(match), _score(recognizer, gaps[i], gaps[i + 1])
                ).alias("score"),
            ),
        )

    def locate_matches(matches: Column, gaps: Column) -> Column:
        lengths = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return _let(
            _prefix_sums(lengths, F.size(matches)),
            lambda ends: build_spans(matches, gaps, ends),
        )

    def spans_or_null(matches: Column) -> Column:
        return F.when(
            F.size(matches) > 0,
            _let(
                F.split(text, recognizer.pattern),
                lambda gaps: locate_matches(matches, gaps),
            ),
        )

    matches = F.regexp_extract_all(text, F.lit(recognizer.pattern), 0)
    return F.coalesce(
        F.when(text.rlike(recognizer.trigger), _let(matches, spans_or_null)), F.array()
    )


def _score(recognizer: Recognizer, before: Column, after: Column) -> Column:
    width = F.lit(CONTEXT_CHARS)
    context = F.lower(F.concat_ws(" ", F.right(before, width), F.left(after, width)))

    def contains_any(words: str) -> Column:
        return context.rlike(rf"(?<!\p{{L}})(?:{words})(?!\p{{L}})").cast("int")

    adjusted = (
        recognizer.score
        + CONTEXT_BOOST * contains_any(recognizer.supporting_words)
        - CONTEXT_PENALTY * contains_any(NEGATIVE_CONTEXT_WORDS)
    )
    return F.round(F.least(adjusted, F.lit(1.0)), 2)


def _prefix_sums(values: Column, n_values: Column) -> Column:
    """Compute prefix sums by doubling the stride. Appending one sum at a time would take quadratic time."""

    def scan_step(sums: Column, level: Column) -> Column:
        stride = F.pow(F.lit(2), level).cast("int")
        return F.transform(
            sums, lambda total, i: total + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.floor(F.log2(n_values))), values, scan_step
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once no matter how often `body` references it."""
    return F.transform(F.array(value), body)[0]
