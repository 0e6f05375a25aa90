"""Read one PGN game and list the FEN after every mainline ply.

`replay_pgn(pgn)` returns the FENs of the start position and of each
mainline ply, plus the reason the game was rejected or cut short (or None).
Reasons, in the order they are checked:

* ``empty``: the PGN is null, empty or only white space;
* ``no_game``: no tag pair and no move can be read;
* ``variant``: a Variant tag other than Standard or Chess960;
* ``bad_fen``: a FEN tag that does not describe a legal setup;
* ``truncated``: an illegal or unreadable move ended the mainline early
  (the plies before it are still returned).

Comments (``{...}`` and ``;`` to end of line), ``$n`` glyphs, ``!``/``?``
suffixes, check marks, move numbers, side variations in parentheses and
result tokens are skipped.
"""

from __future__ import annotations

import re

from boardstats.functions.board import START_FEN, BadSetup, Board, IllegalMove

# A name of letters, digits and underscores, and a string in which \ stands before a quote or another \.
TAG_RE = re.compile(r'\s*\[\s*(\w+)\s*"((?:[^"\\]|\\.)*)"\s*\]\s*', re.ASCII)

TOKEN_RE = re.compile(
    r"""
      (?P<comment>\{[^}]*\}?|;[^\n]*)
    | (?P<open>\()
    | (?P<close>\))
    | (?P<nag>\$\d+)
    | (?P<result>(?:1-0|0-1|1/2-1/2|\*)(?=[\s(){};]|$))
    | (?P<number>\d+(?:\.+|(?=\s|$)))
    | (?P<word>[^\s{}();$]+)
    """,
    re.VERBOSE,
)

SUFFIX_RE = re.compile(r"[!?]+$")

REASONS = ("empty", "no_game", "variant", "bad_fen", "truncated")
PLAIN_VARIANTS = {"standard", "chess960"}
STANDARD = Board()  # copied before a move


# Tags as they are nearly always written, one to a line.
PLAIN_TAGS = re.compile(r'(?:\[\w+ "[^"\\\n]*"\]\n)+', re.ASCII)


def split_tags(pgn: str) -> tuple[dict[str, str], str]:
    """Tag pairs (first occurrence wins) and the movetext after them."""
    tags: dict[str, str] = {}
    lines = pgn.replace("\r\n", "\n").replace("\r", "\n").split("\n")
    i = 0
    while i < len(lines):
        line = lines[i]
        stripped = line.strip()
        if not stripped or stripped.startswith("%"):
            i += 1
            continue
        if not stripped.startswith("["):
            break
        m = TAG_RE.fullmatch(line)
        if m:
            value = m.group(2).replace('\\"', '"').replace("\\\\", "\\")
            tags.setdefault(m.group(1), value)
        i += 1
    return tags, "\n".join(lines[i:])


def mainline_moves(movetext: str) -> list[str]:
    """Move tokens of the mainline, stripped of numbers and annotation suffixes.

    The game ends at its result token; whatever follows is another game.
    """
    moves: list[str] = []
    depth = 0
    for m in TOKEN_RE.finditer(movetext):
        kind = m.lastgroup
        if kind == "open":
            depth += 1
        elif kind == "close":
            depth = max(depth - 1, 0)
        elif kind == "result" and depth == 0:
            break
        elif kind == "word" and depth == 0:
            word = SUFFIX_RE.sub("", m.group(kind))
            if word:
                moves.append(word)
    return moves


def read_start(pgn: str | None) -> tuple[Board | None, str, bool, str | None]:
    """The start position, the movetext, whether there are tags, and the reason if the game is rejected already."""
    if pgn is None or not pgn.strip():
        return None, "", False, "empty"
    plain = PLAIN_TAGS.match(pgn) if "\r" not in pgn else None
    if plain and '[FEN "' not in plain[0] and '[Variant "' not in plain[0]:
        movetext = pgn[plain.end() :].lstrip()
        if movetext[:1] not in ("[", "%"):  # no more tags
            return STANDARD, movetext, True, None
    tags, movetext = split_tags(pgn)
    variant = tags.get("Variant")
    chess960 = False
    if variant is not None:
        v = variant.strip().lower()
        if v not in PLAIN_VARIANTS:
            return None, movetext, True, "variant"
        chess960 = v == "chess960"
    fen = tags.get("FEN")
    if fen is None and not chess960:
        return STANDARD, movetext, bool(tags), None
    try:
        board = Board(fen if fen is not None else START_FEN, chess960=chess960)
        if fen is not None:
            board.check_setup()
    except BadSetup:
        return None, movetext, True, "bad_fen"
    return board, movetext, True, None


def replay_moves(board: Board, moves: list[str]) -> tuple[list[str], str | None]:
    """FEN after each ply (start included), and "truncated" if a move can't be played."""
    board = board.copy()
    fens = [board.fen()]
    for san in moves:
        try:
            board.push_san(san)
        except (IllegalMove, ValueError, IndexError):
            return fens, "truncated"
        fens.append(board.fen())
    return fens, None


def replay_pgn(pgn: str | None) -> tuple[list[str], str | None]:
    """FEN after each ply (start included) and the reject / cut-short reason."""
    board, movetext, tagged, reason = read_start(pgn)
    if board is None:
        return [], reason
    fens, reason = replay_moves(board, mainline_moves(movetext))
    if not tagged and len(fens) == 1:
        return [], "no_game"
    return fens, reason
