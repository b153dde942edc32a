"""Banded Levenshtein edit distance."""

from collections.abc import Hashable, Sequence

_STRIP_SIZE = 1024
_INITIAL_BAND_WIDTH = 512


def is_within_edit_distance(
    a: Sequence[Hashable], b: Sequence[Hashable], limit: int
) -> bool:
    """Return whether the Levenshtein distance between ``a`` and ``b`` is at most ``limit``.

    Narrow bands are tried first because long near-duplicates align close to the diagonal.
    """
    max_matches = min(
        sum(map(set(b).__contains__, a)), sum(map(set(a).__contains__, b))
    )
    if max(len(a), len(b)) - max_matches > limit:
        return False
    band_width = min(abs(len(a) - len(b)) + _INITIAL_BAND_WIDTH, limit)
    while banded_edit_distance(a, b, band_width) > limit:
        if band_width == limit:
            return False
        band_width = min(4 * band_width, limit)
    return True


def banded_edit_distance(
    a: Sequence[Hashable],
    b: Sequence[Hashable],
    band_width: int,
    strip_size: int = _STRIP_SIZE,
) -> int:
    """Return the edit distance if it is at most ``band_width``, otherwise an upper bound on it.

    Uses the bit-parallel algorithm of Myers (1999): each column of the dynamic programming matrix
    is encoded as two bit vectors, its positive (``vp``) and negative (``vn``) vertical deltas. For
    each strip of ``strip_size`` columns, only the rows within the band are kept.
    """
    top = bottom = top_score = vp = vn = 0
    for strip_start in range(0, len(b), strip_size):
        strip = b[strip_start : strip_start + strip_size]
        row_shift = min(max(strip_start - band_width, 0), len(a)) - top
        dropped_mask = (1 << row_shift) - 1
        top_score += (vp & dropped_mask).bit_count() - (vn & dropped_mask).bit_count()
        top += row_shift
        overlap_mask = (1 << (bottom - top)) - 1
        bottom = min(strip_start + len(strip) + band_width, len(a))
        band_mask = (1 << (bottom - top)) - 1
        vp = (vp >> row_shift) | (band_mask ^ overlap_mask)
        vn = vn >> row_shift

        match_masks = dict.fromkeys(strip, 0)
        for row, symbol in enumerate(a[top:bottom]):
            if symbol in match_masks:
                match_masks[symbol] |= 1 << row
        for symbol in strip:
            xv = match_masks[symbol] | vn
            d0 = (((xv & vp) + vp) ^ vp) | xv  # Zero diagonal deltas
            hp = (
                (vn | ~(vp | d0)) << 1 | 1
            ) & band_mask  # Positive horizontal deltas, shifted
            vp = ((vp & d0) << 1 | ~(hp | d0)) & band_mask
            vn = hp & d0
        top_score += len(strip)
    return top_score + vp.bit_count() - vn.bit_count() + len(a) - bottom
