"""Column expressions for H3 cell ids.

Cell ids are 64-bit integers with a fixed bit layout, so parsing, validation and
the whole parent/child hierarchy are integer arithmetic that Spark evaluates in
generated JVM code.  Nothing here calls Python per row.

Layout of a cell id (most significant bit first):

* bit 63: reserved, always 0
* bits 59-62: mode, 1 for a cell
* bits 56-58: reserved, always 0
* bits 52-55: resolution 0-15
* bits 45-51: base cell 0-121
* 15 digits of 3 bits; digit ``i`` (1-based) sits at shift ``45 - 3 * i``.
  Digits up to the resolution are 0-6, unused digits are 7.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The twelve base cells that are pentagons.
PENTAGON_BASE_CELLS = (4, 14, 24, 38, 49, 58, 63, 72, 83, 97, 107, 117)

# Largest number of cells a tile can hold: its descendants five levels down.
TILE_DEPTH = 5
MAX_CELLS_PER_TILE = 7 ** TILE_DEPTH

# White space trimmed from id text: space, tab, line feed, vertical tab, form feed, carriage return.
_WS_CHARS = " \t\n\x0b\x0c\r"
_RES_MASK = 15 << 52
# Bit 0 of every 3-bit digit group, for all 15 digits.
_DIGIT_LOW_BITS = sum(1 << (3 * i) for i in range(15))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _long(v) -> Column:
    return F.lit(v).cast("long") if not isinstance(v, Column) else v.cast("long")


def _shl(c: Column, n) -> Column:
    n = n if isinstance(n, Column) else F.lit(n)
    return F.call_function("shiftleft", c, n.cast("int"))


def _shr(c: Column, n) -> Column:
    n = n if isinstance(n, Column) else F.lit(n)
    return F.call_function("shiftright", c, n.cast("int"))


def strip_ws(text) -> Column:
    """Trim leading and trailing white space (spaces, tabs, line breaks, form feeds)."""
    return F.trim(_col(text), F.lit(_WS_CHARS))


def parse_id_text(text) -> Column:
    """Read id text as a 64-bit integer, without validating it as a cell.

    The text is trimmed; exactly 15 hex digits (any case) are read as hex, else
    all-digit text is read as decimal.  Anything else, or a decimal that does
    not fit in a signed 64-bit integer, gives null.
    """
    t = strip_ws(text)
    as_hex = F.conv(t, 16, 10).cast("long")
    return (
        F.when(t.rlike("^[0-9a-fA-F]{15}$"), as_hex)
        .when(t.rlike("^[0-9]+$"), _try_long(t))
        .otherwise(F.lit(None).cast("long"))
    )


def _try_long(t: Column) -> Column:
    """Decimal text as a long, null when it does not fit."""
    return t.try_cast("long")


def resolution(cell) -> Column:
    """Resolution (bits 52-55) of a cell id."""
    return _shr(_col(cell), 52).bitwiseAND(15).cast("int")


def base_cell(cell) -> Column:
    return _shr(_col(cell), 45).bitwiseAND(127).cast("int")


def digit(cell, i: int) -> Column:
    """The ``i``-th (1-based) 3-bit digit of a cell id."""
    return _shr(_col(cell), 45 - 3 * i).bitwiseAND(7).cast("int")


def used_digits(cell) -> Column:
    """The used digits of a cell as one integer: digit ``res`` in the lowest 3 bits."""
    c = _col(cell)
    r = resolution(c)
    mask = _shl(F.lit(1).cast("long"), r * 3) - 1
    return _shr(c, F.lit(45) - r * 3).bitwiseAND(mask)


def leading_nonzero_digit(cell) -> Column:
    """First non-zero digit among the used digits, 0 when all are zero.

    The highest set bit of the used digits falls in the group of the leading
    non-zero digit; ``bin`` gives its position without a loop over digits.
    """
    u = used_digits(cell)
    group = F.floor((F.length(F.bin(u)) - 1) / 3).cast("int")
    return F.when(u == 0, F.lit(0)).otherwise(_shr(u, group * 3).bitwiseAND(7).cast("int"))


def is_pentagon_base(cell) -> Column:
    return base_cell(cell).isin(*PENTAGON_BASE_CELLS)


def is_valid_cell(cell) -> Column:
    """True when a 64-bit id names a valid H3 cell; false for null.

    Checks the reserved bits, the mode, the base cell, that used digits are 0-6,
    that unused digits are 7, and that no cell under a pentagon starts with the
    deleted digit 1.
    """
    c = _col(cell)
    r = resolution(c)
    unused_bits = (F.lit(45) - r * 3).cast("int")
    unused_mask = _shl(F.lit(1).cast("long"), unused_bits) - 1
    used = _shr(c, unused_bits)
    used_mask = _shl(F.lit(1).cast("long"), (r * 3).cast("int")) - 1
    # A digit is 7 exactly when its three bits are all set.
    sevens = (
        used.bitwiseAND(_shr(used, 1))
        .bitwiseAND(_shr(used, 2))
        .bitwiseAND(F.lit(_DIGIT_LOW_BITS).cast("long"))
        .bitwiseAND(used_mask)
    )
    ok = (
        (c >= 0)
        & (_shr(c, 59).bitwiseAND(15) == 1)
        & (_shr(c, 56).bitwiseAND(7) == 0)
        & (base_cell(c) < 122)
        & (c.bitwiseAND(unused_mask) == unused_mask)
        & (sevens == 0)
        & ~(is_pentagon_base(c) & (leading_nonzero_digit(c) == 1))
    )
    return F.coalesce(ok, F.lit(False))


def parse_cell(text) -> Column:
    """Parse id text (hex or decimal) into a valid cell id, else null."""
    v = parse_id_text(text)
    return F.when(is_valid_cell(v), v)


def parse_hex_text(text) -> Column:
    """Read trimmed text of exactly 15 hex digits as a 64-bit integer, else null."""
    t = strip_ws(text)
    return F.when(t.rlike("^[0-9a-fA-F]{15}$"), F.conv(t, 16, 10).cast("long"))


def parse_hex_cell(text) -> Column:
    """Parse id text only in its 15-digit hex form into a valid cell, else null."""
    v = parse_hex_text(text)
    return F.when(is_valid_cell(v), v)


def to_hex(cell) -> Column:
    """15-digit lower-case hex text of a cell id."""
    return F.lpad(F.lower(F.hex(_col(cell))), 15, "0")


def hex_to_cell(text) -> Column:
    """Integer id of hex text, unvalidated (trusted input such as payload keys)."""
    return F.conv(_col(text), 16, 10).cast("decimal(20,0)").cast("long")


def set_resolution(cell, res) -> Column:
    return _col(cell).bitwiseAND(F.lit(~_RES_MASK).cast("long")).bitwiseOR(
        _shl(_long(res), 52)
    )


def parent(cell, res) -> Column:
    """Ancestor of ``cell`` at ``res``; null if ``res`` is negative or finer than the cell.

    ``res`` may be an int or a column.
    """
    c = _col(cell)
    r = F.lit(res) if not isinstance(res, Column) else res
    fill = _shl(F.lit(1).cast("long"), (F.lit(45) - r * 3).cast("int")) - 1
    out = set_resolution(c, r).bitwiseOR(fill)
    return F.when((r >= 0) & (r <= resolution(c)), out)


def tile_of(cell, step: int = TILE_DEPTH) -> Column:
    """The tile a cell belongs to: its ancestor ``step`` levels up, null above it."""
    c = _col(cell)
    return parent(c, resolution(c) - step)


def descendant_range(tile, res) -> tuple[Column, Column]:
    """Bounds ``(lo, hi)`` containing exactly the ids of a tile's descendants at ``res``.

    Every valid cell at ``res`` under ``tile`` lies in ``[lo, hi]`` and no other
    valid cell at ``res`` does, so a range filter on sorted ids replaces a
    per-row parent computation.
    """
    t = _col(tile)
    hi = set_resolution(t, res)
    tile_bits = (F.lit(45) - resolution(t) * 3).cast("int")
    lo = hi.bitwiseAND(F.bitwise_not(_shl(F.lit(1).cast("long"), tile_bits) - 1))
    return lo, hi


def child_position(cell, res) -> Column:
    """Digit of ``cell`` at level ``res`` (1-based): its position among siblings."""
    c = _col(cell)
    r = F.lit(res) if not isinstance(res, Column) else res
    return _shr(c, (F.lit(45) - r * 3).cast("int")).bitwiseAND(7).cast("int")


def children(cell) -> Column:
    """Array of the valid children of a cell one level finer (7, or 6 under a pentagon's centre)."""
    c = _col(cell)
    r = resolution(c) + 1
    shift = (F.lit(45) - r * 3).cast("int")
    base = set_resolution(c, r).bitwiseAND(F.bitwise_not(_shl(F.lit(7).cast("long"), shift)))
    kids = F.transform(
        F.sequence(F.lit(0), F.lit(6)),
        lambda d: base.bitwiseOR(_shl(d.cast("long"), shift)),
    )
    # Under a pentagon, the child in direction 1 of the all-zero path is deleted.
    pent_centre = is_pentagon_base(c) & (leading_nonzero_digit(c) == 0)
    return F.when(
        r <= 15,
        F.when(pent_centre, F.filter(kids, lambda k: _shr(k, shift).bitwiseAND(7) != 1)).otherwise(kids),
    )


def with_cell(df, text_col: str, out_col: str = "h3index", hex_only: bool = False):
    """Add ``out_col``: the valid cell parsed from ``text_col``, else null.

    The raw number is computed once in its own column so the validity checks,
    which read it many times, do not repeat the text parsing.
    """
    tmp = f"__{out_col}_raw"
    raw = parse_hex_text(text_col) if hex_only else parse_id_text(text_col)
    # One-element explodes pin the parsed number and the checked cell as
    # generator outputs, so filters on the cell are not rewritten into copies
    # of the parsing and checking (which would bloat the generated code).
    staged = df.withColumn(tmp, F.explode(F.array(raw)))
    checked = F.when(is_valid_cell(F.col(tmp)), F.col(tmp))
    return staged.withColumn(out_col, F.explode(F.array(checked))).drop(tmp)
