"""Movetext parsing as Spark expressions.

Movetext looks like ``1. e4 { [%eval 0.17] [%clk 0:03:00] } 1... c5?? { ... } 1-0``.
A *piece* is the text between two closing braces: one ply's move and its
comment.  All parsing uses built-in regular-expression functions, so it runs
inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator between plies: a closing brace and the white space after it.
PLY_SEPARATOR = r"\}\s*"
# First engine eval in pawns; mate scores such as ``#-2`` do not match.
EVAL_PATTERN = r"%eval\s+(-?\d+\.?\d*)"
# First clock tag, hours, minutes and seconds; tenths are ignored.
CLOCK_PATTERN = r"%clk\s+(\d+:\d+:\d+)"
# Black's segments (``12... Nf6 {...}``) up to the next White move number.
BLACK_SEGMENT = r"\d+\.{3}.*?(?=\d+\.\s|\Z)"
# White's segments (``12. e4 {...}``) up to the next Black move number.
WHITE_SEGMENT = r"\d+\.\s+.*?(?=\d+\.{3}\s|\Z)"
# SAN after the move number of a piece; castling does not match.
SAN_PATTERN = r"^\s*\d+\.+\s*([NBRQK]?[a-h]?[1-8]?x?[a-h][1-8](?:=[NBRQ])?[+#]?)"
# Separator inside the game identifier.
GAME_ID_SEPARATOR = "||"
# A move number token (``12.`` or ``12...``) not preceded by a digit or dot.
MOVE_NUMBER_PATTERN = r"(?<![\d.])\d+\.(?:\.\.)?\s"
# Result tokens that end a movetext.
RESULT_TOKEN = r"^(1-0|0-1|1/2-1/2|\*)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def game_id(site="Site", date="UTCDate", time="UTCTime") -> Column:
    """Lower-case hex SHA-256 of site, date and time joined by ``||``; NULLs skipped."""
    return F.sha2(F.concat_ws(GAME_ID_SEPARATOR, _col(site), _col(date), _col(time)), 256)


def only_with(tag: str, moves="Moves") -> Column:
    """The movetext if it contains ``tag``, else NULL."""
    return F.when(_col(moves).contains(tag), _col(moves))


def blunder_count(text) -> Column:
    """Non-overlapping ``??`` marks: ``?`` and ``?!`` count 0, ``???`` 1, ``????`` 2."""
    return F.regexp_count(_col(text), F.lit(r"\?\?")).cast("int")


def white_moves(moves) -> Column:
    """Movetext with Black's segments removed, trimmed."""
    return F.trim(F.regexp_replace(_col(moves), BLACK_SEGMENT, ""))


def black_moves(moves) -> Column:
    """Movetext with White's segments removed, trimmed."""
    return F.trim(F.regexp_replace(_col(moves), WHITE_SEGMENT, ""))


def pieces(moves) -> Column:
    """Array of ply pieces; the text after the last comment is the final piece."""
    return F.split(_col(moves), PLY_SEPARATOR)


def eval_pawns(piece) -> Column:
    """First numeric eval in pawns, NULL for mate scores or no eval."""
    return F.regexp_extract(_col(piece), EVAL_PATTERN, 1).try_cast("double")


def centipawns(piece) -> Column:
    return eval_pawns(piece) * F.lit(100.0)


def clock_seconds(piece) -> Column:
    """Remaining clock ``3600*h + 60*m + s`` from the first clock tag, NULL if none."""
    clock = F.regexp_extract(_col(piece), CLOCK_PATTERN, 1)
    h, m, s = (F.split_part(clock, F.lit(":"), F.lit(i)).try_cast("int") for i in (1, 2, 3))
    return h * 3600 + m * 60 + s


def san(piece) -> Column:
    """SAN of the move in a piece without marks; empty for castling."""
    return F.regexp_extract(_col(piece), SAN_PATTERN, 1)


def is_capture(san_col) -> Column:
    return _col(san_col).contains("x")


def is_king_move(san_col) -> Column:
    return _col(san_col).startswith("K")


def mark(piece) -> Column:
    """Annotation mark of a piece: ``??``, ``?!``, ``?`` or ``none``."""
    p = _col(piece)
    return (
        F.when(p.contains("??"), F.lit("??"))
        .when(p.contains("?!"), F.lit("?!"))
        .when(p.contains("?"), F.lit("?"))
        .otherwise(F.lit("none"))
    )


def move_number_count(moves) -> Column:
    return F.regexp_count(_col(moves), F.lit(MOVE_NUMBER_PATTERN))


def comment_count(moves) -> Column:
    return F.regexp_count(_col(moves), F.lit(r"\{"))


def move_tokens(moves) -> Column:
    """SAN tokens in order: comments, move numbers and the final result removed."""
    stripped = F.trim(F.regexp_replace(_col(moves), r"\{[^}]*\}", " "))
    tokens = F.filter(F.split(stripped, r"\s+"), lambda t: (t != "") & ~t.rlike(r"^\d+\.(\.\.)?$"))
    last = F.element_at(tokens, -1)
    return F.when(
        (F.size(tokens) > 0) & last.rlike(RESULT_TOKEN),
        F.slice(tokens, 1, F.greatest(F.size(tokens) - 1, F.lit(0))),
    ).otherwise(tokens)


def strip_suffix_marks(token) -> Column:
    """A SAN token without trailing ``?``, ``!``, ``+`` and ``#``."""
    return F.regexp_replace(_col(token), r"[?!+#]+$", "")


def first_move(moves) -> Column:
    """White's first move for movetext starting with ``1.``, marks removed; NULL otherwise."""
    m = _col(moves)
    tok = F.regexp_extract(m, r"^1\.\s*(\S+)", 1)
    return F.when(m.startswith("1.") & (tok != ""), strip_suffix_marks(tok))
