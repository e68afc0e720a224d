"""Splits text into byte-level BPE pieces without a regular expression.

The split pattern is that of the common 50k byte-level vocabularies:
contractions, then letters, digits or other characters each with an optional
blank before them, then white space. A small automaton reads one symbol per
character; a character starts a piece depending on the state before it. Every
symbol is a function from state to state and functions compose associatively,
so the states at all characters come from a blocked prefix scan over numpy
arrays: the composition of each block, then across blocks, then within.
"""

import functools
import unicodedata

import numpy as np

#: White space as regular expressions for Unicode text define it.
SPACES = [9, 10, 11, 12, 13, 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: Endings after an apostrophe that form a piece of their own.
SHORT_ENDINGS, LONG_ENDINGS = "stmd", ("re", "ve", "ll")

OTHER, LETTER, DIGIT, SPACE = range(4)
# Symbols beyond the four classes: the last white space before text (a blank joins what follows, others
# stand alone), and an apostrophe with a one- or two-letter ending.
BLANK_BEFORE, SPACE_ALONE, SHORT, LONG = range(4, 8)
# States: the kind of piece that the last character belongs to.
IN_OTHER, IN_LETTERS, IN_DIGITS, IN_SPACE, JOINING, FRESH, ONE_LEFT, TWO_LEFT = range(8)
BLOCK = 64


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """The next state and whether the character starts a piece."""
    if state in (ONE_LEFT, TWO_LEFT):
        return (FRESH if state == ONE_LEFT else ONE_LEFT), False
    if symbol in (SHORT, LONG) and state not in (IN_OTHER, JOINING):
        return (ONE_LEFT if symbol == SHORT else TWO_LEFT), True
    if symbol == BLANK_BEFORE:
        return JOINING, True
    if symbol == SPACE_ALONE:
        return FRESH, True
    kind = OTHER if symbol in (SHORT, LONG) else symbol
    return kind, state not in (kind, JOINING)


@functools.cache
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The functions that any text can compose, by number: composition table, images, numbers of symbols, and starts."""
    symbols = [tuple(_step(state, symbol)[0] for state in range(8)) for symbol in range(8)]
    symbols += [(f[FRESH],) * 8 for f in symbols]  # at the start of a text, whatever came before
    functions = {tuple(range(8)): 0}
    order = [tuple(range(8))]
    for f in order:
        for g in symbols:
            if (h := tuple(g[x] for x in f)) not in functions:
                functions[h] = len(order)
                order.append(h)
    images = np.array(order, np.uint8)
    after = np.array([[functions[tuple(g[x] for x in f)] for g in order] for f in order], np.uint16)
    starts = np.array([[_step(state, symbol)[1] for symbol in range(8)] for state in range(8)])
    return after, images, np.array([functions[s] for s in symbols], np.uint16), starts


@functools.cache
def _classes() -> np.ndarray:
    """The class of every code point, from its Unicode category."""
    kinds = np.fromiter((" LN".find(unicodedata.category(chr(c))[0]) for c in range(0x110000)), np.int8, 0x110000)
    classes = np.maximum(kinds, OTHER).astype(np.uint8)
    classes[SPACES] = SPACE
    return classes


def piece_starts(joined: str, text_starts: np.ndarray) -> np.ndarray:
    """Positions, in code points, at which pieces start in texts that lie end to end in ``joined``.

    ``text_starts`` holds the position of each text that is not empty.
    """
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    n = len(points)
    if not n:
        return np.empty(0, np.int64)
    symbols = _classes()[points]
    first = np.zeros(n + 1, bool)
    first[text_starts] = first[n] = True
    space = symbols == SPACE
    last = space & ~first[1:]
    last[:-1] &= ~space[1:]
    symbols[last] = np.where(points[last] == 32, BLANK_BEFORE, SPACE_ALONE)
    for at in np.flatnonzero(points == 39).tolist():
        room = 0 if first[at + 1] else 1 if first[at + 2] else 2
        ending = joined[at + 1 : at + 1 + room]
        if ending and ending[0] in SHORT_ENDINGS:
            symbols[at] = SHORT
        elif ending in LONG_ENDINGS:
            symbols[at] = LONG
    after, images, of_symbol, starts = _automaton()

    blocks = -(-n // BLOCK)
    steps = np.zeros(blocks * BLOCK, np.uint16)
    steps[:n] = of_symbol[symbols + 8 * first[:n].astype(np.uint8)]
    steps = np.ascontiguousarray(steps.reshape(blocks, BLOCK).T)
    for at in range(1, BLOCK):
        steps[at] = after[steps[at - 1], steps[at]]
    whole, reach = steps[-1].copy(), 1
    while reach < blocks:
        whole[reach:] = after[whole[:-reach], whole[reach:]]
        reach *= 2
    before_block = np.concatenate(([FRESH], images[whole[:-1], FRESH]))
    states = images[steps, before_block[None, :]].T.reshape(-1)[: n - 1]
    return np.flatnonzero(starts[np.concatenate(([FRESH], states)), symbols] | first[:n])


def pieces(text: str) -> list[str]:
    """The pieces of one text, which they make up without gaps."""
    starts = piece_starts(text, np.zeros(min(1, len(text)), np.int64)).tolist()
    return [text[a:b] for a, b in zip(starts, starts[1:] + [len(text)])]
