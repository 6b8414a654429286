"""Bitwise operations on the 64-bit cell ids of the hierarchical hexagon grid.

From the most significant bit, an id holds the mode tag 8 in one byte, the resolution in 4 bits, the base cell in 7
bits, and fifteen 3-bit digits. The first `resolution` digits each select one of seven children; unused digits are 7.
"""

MAX_RESOLUTION = 15
BASE_CELLS = 122
# The base cells at the vertices of the icosahedron. A pentagon has no child 1.
PENTAGONS = (4, 14, 24, 38, 49, 58, 63, 72, 83, 97, 107, 117)

_CELL_MODE_BITS = f"{8 << 56}L"
_DIGITS_MASK = f"{(1 << 45) - 1}L"
_DIGIT_LOW_BITS_MASK = f"{int('001' * MAX_RESOLUTION, 2)}L"

Level = int | str


def _unused_bit_count(level: Level) -> str:
    return f"(3 * ({MAX_RESOLUTION} - ({level})))"


def _unused_digits_mask(level: Level) -> str:
    return f"(shiftleft(1L, {_unused_bit_count(level)}) - 1)"


def resolution(cell: str) -> str:
    return f"int(shiftright({cell}, 52) & 15)"


def base_cell(cell: str) -> str:
    return f"int(shiftright({cell}, 45) & 127)"


def digit(cell: str, level: Level) -> str:
    return f"int(shiftright({cell}, {_unused_bit_count(level)}) & 7)"


def path(cell: str) -> str:
    """Extract the digits in use as a single octal number."""
    return f"shiftright({cell} & {_DIGITS_MASK}, {_unused_bit_count(resolution(cell))})"


def leading_digit(digits: str) -> str:
    """Return the first non-zero digit of a path, or 0 if there is none."""
    return f"int(shiftright({digits}, 3 * int(log2({digits} + 0.5D) / 3)))"


def build_cell_id(base: str, digits: str, level: Level) -> str:
    """Build a cell id from its base cell, path and resolution."""
    return (
        f"({_CELL_MODE_BITS} | shiftleft(bigint({level}), 52) | shiftleft(bigint({base}), 45)"
        f" | shiftleft(bigint({digits}), {_unused_bit_count(level)}) | {_unused_digits_mask(level)})"
    )


def ancestor(cell: str, level: Level) -> str:
    """Return the cell's ancestor at resolution `level`, which must not be finer than the cell's own."""
    return f"({cell} & ~{15 << 52}L | shiftleft(bigint({level}), 52) | {_unused_digits_mask(level)})"


def child(parent: str, level: int, last_digit: str) -> str:
    """Return the child cell at resolution `level` by appending `last_digit` to the parent's path."""
    return f"({parent} + {1 << 52}L - shiftleft(7L - {last_digit}, {_unused_bit_count(level)}))"


def cell_and_ancestors(cell: str, level: int) -> str:
    """Return an array containing a cell of resolution `level` and all its ancestors."""
    return (
        "array("
        + ", ".join(
            ancestor(cell, ancestor_level) for ancestor_level in range(level + 1)
        )
        + ")"
    )


def is_pentagon(cell: str) -> str:
    return f"({base_cell(cell)} IN {PENTAGONS} AND {path(cell)} = 0)"


def descendant_count(cell: str, level: Level) -> str:
    """Count the cell's descendants at resolution `level`."""
    hexagon_descendants = f"bigint(pow(7, {level} - {resolution(cell)}))"
    return f"if({is_pentagon(cell)}, 1 + 5 * ({hexagon_descendants} - 1) DIV 6, {hexagon_descendants})"


def is_valid(cell: str) -> str:
    """Check that a number is a valid cell id at any resolution."""
    digits = path(cell)
    unused_mask = _unused_digits_mask(resolution(cell))
    invalid_digit_bits = f"{digits} & shiftright({digits}, 1) & shiftright({digits}, 2) & {_DIGIT_LOW_BITS_MASK}"
    return (
        f"(shiftright({cell}, 56) = 8 AND {base_cell(cell)} < {BASE_CELLS}"
        f" AND ({cell} & {unused_mask}) = {unused_mask} AND ({invalid_digit_bits}) = 0"
        f" AND NOT ({base_cell(cell)} IN {PENTAGONS} AND {leading_digit(digits)} = 1))"
    )


def normalise_text(text: str) -> str:
    """Trim surrounding spaces and lowercase ASCII letters."""
    return f"translate(trim({text}), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def parse_hex_unchecked(text: str) -> str:
    """Parse a string without validation. It must contain only hexadecimal digits."""
    return f"bigint(conv({text}, 16, 10))"


def parse_hex(text: str) -> str:
    """Parse 15 hexadecimal digits, ignoring surrounding spaces, or return null. The result may not be a valid id."""
    return rf"if({text} RLIKE r'\A *[0-9a-fA-F]{{15}} *\z', {parse_hex_unchecked(f'trim({text})')}, NULL)"


def format_hex(cell: str) -> str:
    return f"lower(hex({cell}))"
