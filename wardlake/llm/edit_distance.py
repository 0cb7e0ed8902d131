"""Bounded edit distance as Spark SQL expressions over arrays of characters."""

# The band's 2k + 1 diagonals, plus one carry bit, must fit in a signed 64-bit integer.
MAX_EDITS = 30


def within_edit_distance_sql(left: str, right: str, limit: int) -> str:
    """Return a SQL predicate checking that two non-empty arrays are at most ``limit`` edits apart.

    This is Myers' bit-parallel algorithm on a diagonal band (Hyyrö, "A bit-vector algorithm for
    computing Levenshtein and Damerau edit distances", 2003). Bit b of ``rise`` and ``fall`` encodes
    the vertical delta at row j + b - limit of column j, so one step per element of ``right``
    computes a whole column of the band. Rows above the matrix mirror its first column.
    ``distance`` tracks the diagonal that ends in the last cell and never decreases along it.
    """
    if not 0 <= limit <= MAX_EDITS:
        raise ValueError(f"The limit must lie between 0 and {MAX_EDITS}, not {limit}")
    band_mask = (1 << 2 * limit + 1) - 1
    above_mask = (1 << limit) - 1
    length_diff = f"(size({left}) - size({right}))"
    match_mask = " | ".join(
        f"IF(get({left}, j + {bit - limit}) = symbol, {1 << bit}L, 0L)"
        for bit in range(2 * limit + 1)
    )
    diagonal_zero = (
        f"((((equal & s.rise) + s.rise) ^ s.rise) | equal | s.fall) & {band_mask}L"
    )
    horizontal_pos = "(s.fall | ~(level | s.rise))"
    horizontal_neg = "(level & s.rise)"
    next_state = f"""struct(
        ({horizontal_neg} | ~(shiftright(level, 1) | {horizontal_pos})) & {band_mask}L AS rise,
        shiftright(level, 1) & {horizontal_pos} AS fall,
        s.distance + 1 - getbit(level, {limit} + {length_diff}) AS distance)"""
    distance = f"""aggregate(
        transform({right}, (symbol, j) -> {match_mask}),
        struct({band_mask ^ above_mask}L AS rise, {above_mask}L AS fall, abs({length_diff}) AS distance),
        (s, equal) ->
            IF(s.distance > {limit}, s, transform(array({diagonal_zero}), level -> {next_state})[0])
    ).distance"""
    return f"IF(abs({length_diff}) > {limit}, false, {distance} <= {limit})"


def bigram_signature_sql(characters: str) -> str:
    """Return SQL for a 64-bit bigram signature in which one edit changes at most four bits."""
    bits = f"transform({characters}, (c, i) -> shiftleft(1L, hash(c, get({characters}, i + 1))))"
    return f"aggregate({bits}, 0L, (signature, one) -> signature ^ one)"
