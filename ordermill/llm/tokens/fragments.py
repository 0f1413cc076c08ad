"""Partial token alignments (fragments) for byte ranges of a text, and merging of adjacent fragments.

A token belongs to the range in which it ends. A cut is a token boundary shared by both tokenizers.
A range's fragment consists of:

- the open prefix: the tokens up to the first cut, which complete a group that may have started earlier;
- the closed groups between cuts, or null if there is no cut, in which case all tokens are in the prefix;
- the open suffix: the tokens after the last cut, whose group is completed by a later range.

Fragments form a monoid, so a long text's fragments can be merged associatively. Tokens are packed as
little-endian 32-bit codes: ``2 * id``, plus one on side B. A closed group stores its A codes, then its B codes.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from ordermill.llm.tokens.encoders import Tokens

FRAGMENT_TYPE = pa.struct(
    {
        "faithful": pa.bool_(),
        "n_a": pa.int64(),
        "n_b": pa.int64(),
        "n_cuts": pa.int64(),
        "prefix_a": pa.binary(),
        "prefix_b": pa.binary(),
        "closed": pa.binary(),
        "suffix_a": pa.binary(),
        "suffix_b": pa.binary(),
    }
)
_IDENTITY_FRAGMENT = (True, 0, 0, 0, b"", b"", None, b"", b"")
_LOSSY_FRAGMENT = (False, *_IDENTITY_FRAGMENT[1:])


def fragment_of(a: Tokens | None, b: Tokens | None, start: int, stop: int) -> tuple:
    """Build the ``FRAGMENT_TYPE`` tuple for the tokens whose end offsets are in ``(start, stop]``."""
    if a is None or b is None:
        return _LOSSY_FRAGMENT
    codes = []
    last_byte_offsets = []
    end_counts = np.zeros(stop - start, np.uint8)
    for side, tokens in enumerate((a, b)):
        token_slice = slice(*np.searchsorted(tokens.ends, (start, stop), "right"))
        codes.append(2 * tokens.ids[token_slice] + side)
        last_byte_offsets.append(tokens.ends[token_slice] - (start + 1))
        end_counts[last_byte_offsets[side]] += 1
    # A token's group id is the number of cuts before it.
    cut_masks = [end_counts[offsets] == 2 for offsets in last_byte_offsets]
    group_ids = [np.cumsum(mask) - mask for mask in cut_masks]
    n_cuts = int(np.count_nonzero(cut_masks[0]))
    (start_a, stop_a), (start_b, stop_b) = (
        np.searchsorted(ids, (1, max(n_cuts, 1))) for ids in group_ids
    )
    sorted_codes = np.concatenate(codes)[
        np.argsort(np.concatenate(group_ids), kind="stable")
    ]
    closed = (
        sorted_codes[start_a + start_b : stop_a + stop_b].tobytes() if n_cuts else None
    )
    prefix = codes[0][:start_a].tobytes(), codes[1][:start_b].tobytes()
    suffix = codes[0][stop_a:].tobytes(), codes[1][stop_b:].tobytes()
    return True, len(codes[0]), len(codes[1]), n_cuts, *prefix, closed, *suffix


def compose(left: Column, right: Column) -> Column:
    """Merge two adjacent fragments. If both have a cut, the tokens between those cuts form a closed group."""
    left_has_cut = left.closed.isNotNull()
    right_has_cut = right.closed.isNotNull()
    boundary_group = left.suffix_a, right.prefix_a, left.suffix_b, right.prefix_b
    fields = {name: left[name] + right[name] for name in ("n_a", "n_b", "n_cuts")}
    fields["faithful"] = left.faithful & right.faithful
    fields["closed"] = F.coalesce(
        F.concat(left.closed, *boundary_group, right.closed), left.closed, right.closed
    )
    for prefix, suffix in (("prefix_a", "suffix_a"), ("prefix_b", "suffix_b")):
        fields[prefix] = F.when(left_has_cut, left[prefix]).otherwise(
            F.concat(left[prefix], right[prefix])
        )
        extended_suffix = F.concat(left[suffix], right[prefix])
        fields[suffix] = F.when(
            left_has_cut & ~right_has_cut, extended_suffix
        ).otherwise(right[suffix])
    return F.struct(*(fields[name].alias(name) for name in FRAGMENT_TYPE.names))


def compose_all(fragments: Column) -> Column:
    """Merge an array of adjacent fragments into one."""
    identity = F.struct(*map(F.lit, _IDENTITY_FRAGMENT)).cast(
        from_arrow_type(FRAGMENT_TYPE)
    )
    return F.aggregate(fragments, identity, compose)


def finalize_alignment(fragment: Column) -> list[Column]:
    """Return ``n_a``, ``n_b``, ``n_groups`` and ``groups`` for a whole text, which starts and ends at a cut."""
    counts = {"n_a": fragment.n_a, "n_b": fragment.n_b, "n_groups": fragment.n_cuts}
    groups = F.when(
        fragment.faithful,
        F.concat(fragment.prefix_a, fragment.prefix_b, fragment.closed),
    )
    return [
        *(
            F.when(fragment.faithful, count).otherwise(0).alias(name)
            for name, count in counts.items()
        ),
        F.coalesce(groups, F.lit(b"")).alias("groups"),
    ]
