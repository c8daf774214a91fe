"""Undo the spelling tricks that hide words: ``1d10t``, ``i d i o t``, ``idiiiot``.

A hidden word is seen as a plain one that went through a noisy channel.  Every
character of it may stand for some letters or for nothing, which gives a
lattice of spellings, and the Viterbi algorithm finds the likeliest path under
a trigram model of letters counted over the whole corpus.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexloom.session import ship_package

# Letters that a character is written for.
STANDS_FOR = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "bg", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "*": "aeiou",
}
SYMBOLS = 27
"""Letters a to z as 1 to 26, and 0 for everything between words."""

SWAP_COST, DROP_COST = 0.5, 2.0
"""Negative log probabilities of writing another character for a letter, and one for nothing."""

ONE_LETTER_WORDS = "aiu"

_LETTERS = 0x250  # Latin letters with their accented forms lie below
CHUNK = 1 << 22


def _symbol(code: int) -> int:
    base = unicodedata.normalize("NFKD", chr(code))[0].lower()
    return ord(base) - 96 if "a" <= base <= "z" else 0


_SYMBOL_OF = np.array([_symbol(c) for c in range(_LETTERS)] + [0], np.int32)

_WORD = re.compile(r"[^\W\d_]+")
_SPACED = re.compile(r"(?<![^\W_])\S(?:\s+\S){2,}(?![^\W_])")
"""Single characters set apart by white space; punctuation may stand before the first and after the last."""

_WHITE = np.array([chr(c).isspace() for c in range(0x3001)] + [False])
_STRETCHED = re.compile(r"[^\W\d_]*?([^\W\d_])\1\1[^\W\d_]*")
_SINGLES = re.compile(r"[^\W_](?:[.\-_*][^\W_]){2,}$")
"""Letters of one word with a joint after each but the last."""

_EDGES = ".,;:?!%&#*'\"()[]{}<>/\\|=~`"
"""Punctuation around a word; inside one or in front it may stand for a letter."""

_LEAD = re.compile(r"[!|*]*$")
_TAIL = re.compile(r"(.)\1{2,}$")


def letter_counts(docs: DataFrame) -> np.ndarray:
    """Counts of all letter trigrams in every text of ``docs``, as a cube of 27 symbols a side.

    Each task counts its own texts; a row per trigram and task is all that moves.
    """

    ship_package()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(SYMBOLS**3, np.int64)
        for batch in batches:
            for text in batch["text"].dropna():
                for start in range(0, len(text), CHUNK):
                    part = f" {text[start : start + CHUNK]} ".encode("utf-32-le", "surrogatepass")
                    s = _SYMBOL_OF[np.minimum(np.frombuffer(part, np.uint32), _LETTERS)]
                    total += np.bincount((s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], minlength=len(total))
        used = np.flatnonzero(total)
        yield pd.DataFrame({"gram": used, "n": total[used]})

    grams = docs.select("text").mapInPandas(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    counts = np.zeros(SYMBOLS**3, np.int64)
    for gram, n in grams.collect():  # at most 27 ** 3 rows
        counts[gram] = n
    return counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)


def letter_costs(counts: np.ndarray) -> np.ndarray:
    """Negative log probability of each letter after the two before it, backed off to one and to none."""
    single = (counts.sum((0, 1)) + 1.0) / (counts.sum() + SYMBOLS)
    pair = (counts.sum(0) + 10 * single) / (counts.sum((0, 2))[:, None] + 10)
    triple = (counts + 10 * pair[None]) / (counts.sum(2)[:, :, None] + 10)
    return -np.log(triple)


def _lattice(hidden: str) -> list[list[tuple[str, float]]]:
    """What each character of a hidden word may stand for, with its cost."""
    slots: list[list[tuple[str, float]]] = []
    run, before = 0, ""
    for i, c in enumerate(hidden):
        run, before = run + 1 if c == before else 0, c  # equal characters before this one
        if c == " ":  # between spaced letters, where a word may end
            slots.append([("", 0.0), (" ", 0.0)])
            continue
        if run > 1:
            continue  # of a run of one character at most two count
        elif c in STANDS_FOR:
            price = SWAP_COST + math.log(len(STANDS_FOR[c]))
            slots.append([*((letter, price) for letter in STANDS_FOR[c]), ("", DROP_COST)])
        elif run == 1 and hidden[i + 1 : i + 2] == c:
            slots.append([(c, SWAP_COST), ("", SWAP_COST)])
        elif c.isalpha():
            slots.append([(c, 0.0)])
    return slots


def decoder(costs: np.ndarray) -> Callable[[str], str]:
    """A function that finds the likeliest plain word behind a hidden one in lower case.

    A blank in the hidden word is kept where a word likely ends, and left out elsewhere.
    """
    table = costs.tolist()

    @lru_cache(maxsize=100_000)
    def decode(hidden: str) -> str:
        best: dict[tuple[int, int], tuple[float, tuple]] = {(0, 0): (0.0, ())}  # paths as (path before, letter)
        for slot in [*_lattice(hidden), [(" ", 0.0)]]:
            after: dict[tuple[int, int], tuple[float, tuple]] = {}
            for (a, b), (cost, path) in best.items():
                for letter, price in slot:
                    if letter:
                        s = int(_SYMBOL_OF[min(ord(letter[0]), _LETTERS)])
                        key, total = (b, s), cost + price + table[a][b][s]
                    else:
                        key, total = (a, b), cost + price
                    if key not in after or total < after[key][0]:
                        after[key] = (total, (path, letter) if letter else path)
            best = after
        path, letters = min(best.values(), key=lambda found: found[0])[1], []
        while path:
            path, letter = path
            letters.append(letter)
        return "".join(reversed(letters)).strip()

    return decode


def _without_tail(hidden: str) -> set[str]:
    """The hidden word with three or more equal characters at its end cut to one; symbols may also be mere decoration."""
    tail = _TAIL.search(hidden)
    if not tail:
        return {hidden}
    short = hidden[: tail.start() + 1]
    return {short} if short[-1].isalnum() else {short, short[:-1]}


def _spaced_words(run: str, decode: Callable[[str], str]) -> set[str]:
    """The words that a run of single characters may spell.

    Words end where the gap is wider than others, or where the letters make it
    likely.  As letters alone cannot tell "a stable" from "as table", the run is
    also read as one word, with and without a one-letter word at either end.
    """
    words: set[str] = set()
    narrow = min(map(len, re.findall(r"\s+", run)))
    for part in {run, *re.split(rf"\s{{{narrow + 1},}}", run)}:
        letters = part.split()
        if not any(c.isalpha() for c in letters):
            continue
        words.update(decode(" ".join(letters)).split())
        first, last = letters[0] in ONE_LETTER_WORDS, letters[-1] in ONE_LETTER_WORDS
        for start in {0, int(first)}:
            for end in {0, int(last)}:
                words.add(decode("".join(letters[start : len(letters) - end])))
    return words


def restored_words(text: str, decode: Callable[[str], str]) -> set[str]:
    """The distinct words of ``text`` in lower case, hidden ones restored."""
    text = text.lower()
    words = set()
    for token in set(text.split()):
        if token.isalpha():
            words.add(token)
            continue
        core = token.strip(_EDGES)
        if core and token[0] in "!|*\"'([{<" and (lead := _LEAD.search(token[: token.index(core)]).group()):
            words.update(decode(form) for form in _without_tail(lead + core))
        if core.isalpha():
            words.add(core)
        elif _SINGLES.match(core):
            words.add(decode(core[::2]))
            if "*" in core:  # a star may also stand for a letter
                words.add(decode(core))
        elif plain := _WORD.findall(core):
            words.update(w for w in plain if len(w) > 2)
            if any(c in STANDS_FOR for c in core):
                words.update(decode(form) for form in _without_tail(core))
    code = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    same = code[1:] == code[:-1]
    if (same[1:] & same[:-1] & (code[2:] > ord("@"))).any():
        words.update(decode(m.group()) for m in _STRETCHED.finditer(text))
    white = _WHITE[np.minimum(code, len(_WHITE) - 1)]
    if (white[:-2] & ~white[1:-1] & white[2:]).any():
        for run in {m.group() for m in _SPACED.finditer(text)}:
            words |= _spaced_words(run, decode)
    return words
