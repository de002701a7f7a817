"""Column expressions for parsing a game's PGN and URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ECO code in an opening URL and in the PGN's ECO tag.
_URL_OPENING = r"(?U)/openings/([A-E]\d+)"
_TAG_OPENING = r'\[ECO "([A-E]\d+)"\]'

# A {comment} and a [tag]; both can span multiple lines.
_COMMENT = r"\{[^}]*\}"
_TAG = r"\[[^\]]*\]"

# Digits at the start of a word, followed by a dot. Matching a digit before the lookbehind is faster.
_MOVE_NUMBER = r"\p{Nd}(?<![\p{L}\p{N}_]\p{Nd})\p{Nd}*\."

# A token that starts with a letter.
_HALF_MOVE = r"(?<!\S)[A-Za-z]\S*+"

# A clock mark, captured with a precision of tenths of a second.
_CLOCK_MARK = r"\[%clk (\d+:\d\d:\d\d(?:\.\d)?)(?:(?<=\.\d)\d+)?\]"

# A half-move and everything up to the next one. A tag ends at its first ] outside a comment.
_COMMENT_OR_TAG = rf"{_COMMENT}|\[(?:[^\]{{]++|{_COMMENT}|\{{)*+\]"
_WORD = rf"(?:[^\s\[{{]++|(?!{_COMMENT_OR_TAG})\S)++"
_BETWEEN_MOVES = rf"(?:\s|{_COMMENT_OR_TAG}|(?![A-Za-z]){_WORD})*+"
_ANNOTATED_MOVE = rf"\G{_BETWEEN_MOVES}({_WORD}{_BETWEEN_MOVES})"
_EXACT_CLOCK_MARK = r"\[%clk ([0-9]{1,9}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?)\]"


def game_id_from_url(url: Column) -> Column:
    """The last segment of a game's URL, ignoring trailing slashes; '' without a URL."""
    return F.substring_index(F.rtrim(F.coalesce(url, F.lit("")), F.lit("/")), "/", -1)


def opening_from_url(url: Column) -> Column:
    """Extract the ECO code, such as B20, from an opening URL; null if the URL only has the opening name."""
    return F.nullif(F.regexp_extract(url, _URL_OPENING, 1), F.lit(""))


def opening_from_tag(pgn: Column) -> Column:
    """Extract the code from the first valid ECO tag; null if there is none."""
    return F.nullif(F.regexp_extract(pgn, _TAG_OPENING, 1), F.lit(""))


def move_count(pgn: Column) -> Column:
    """Count the move numbers outside tags; 0 if the PGN is null or empty.

    Black's `1...` also counts as a move number, so the count roughly doubles for a PGN that numbers both sides.
    """
    movetext = F.regexp_replace(
        F.coalesce(pgn, F.lit("")), rf"(?U){_TAG}[\s\x1c-\x1f]*", ""
    )
    return F.regexp_count(movetext, F.lit(_MOVE_NUMBER))


def opening_moves(pgn: Column, depth: int) -> Column:
    """Extract up to the first `depth` half-moves verbatim, wherever they appear in the PGN."""
    movetext = F.regexp_replace(F.regexp_replace(pgn, _COMMENT, " "), _TAG, " ")
    opening_text = F.regexp_extract(
        movetext, rf"(?s)(?:.*?{_HALF_MOVE}){{0,{depth}}}", 0
    )
    return F.regexp_extract_all(opening_text, F.lit(_HALF_MOVE), 0)


def tag_value(pgn: Column, name: str) -> Column:
    """Extract the value of the first [name "value"] tag; null if there is none."""
    return F.get(F.regexp_extract_all(pgn, F.lit(rf'\[{name} "([^"]*+)"\]'), 1), 0)


def annotated_moves(pgn: Column) -> Column:
    """Extract all half-moves verbatim, each with its trailing comments, tags and move numbers."""
    return F.regexp_extract_all(pgn, F.lit(_ANNOTATED_MOVE), 1)


def strip_annotations(annotated: Column) -> Column:
    """Strip the trailing annotations from an `annotated_moves` element."""
    return F.regexp_extract(annotated, _WORD, 0)


def clock_after(annotated: Column) -> Column:
    """Parse the first clock mark of an `annotated_moves` element into seconds; null if there is none."""
    return _clock_seconds(
        F.get(F.regexp_extract_all(annotated, F.lit(_EXACT_CLOCK_MARK), 1), 0)
    )


def player_clock_marks(pgn: Column, color: Column) -> Column:
    """Extract one side's clock marks as H:MM:SS or H:MM:SS.t. Assumes the sides alternate, starting with white."""
    parity = F.when(color == "white", 0).otherwise(1)
    return F.filter(
        F.regexp_extract_all(pgn, F.lit(_CLOCK_MARK), 1),
        lambda _, index: index % 2 == parity,
    )


def clock_tenths(mark: Column) -> Column:
    """Convert a `player_clock_marks` element to whole tenths of a second."""
    return F.rint(_clock_seconds(mark) * 10)


def _clock_seconds(mark: Column) -> Column:
    hours = F.substring_index(mark, ":", 1).cast("double")
    minutes = F.substring(F.substring_index(mark, ":", -2), 1, 2).cast("int")
    seconds = F.substring_index(mark, ":", -1).cast("double")
    return (hours * 60 + minutes) * 60 + seconds
