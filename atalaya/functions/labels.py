"""Label encoding, decoding and static value mappings."""

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from atalaya.functions import ColumnOrName


def recode(value: ColumnOrName, mapping: Mapping) -> Column:
    """Look up the value in a small mapping, returning null if the key is missing."""
    lookup_map = F.create_map(*map(F.lit, chain.from_iterable(mapping.items())))
    return F.try_element_at(lookup_map, value)


def label_to_index(label: ColumnOrName, labels: Sequence[str]) -> Column:
    """Return the label's 1-based index in ``labels``, or null if it is not found."""
    return recode(label, {name: index for index, name in enumerate(labels, 1)})


def index_to_label(index: ColumnOrName, labels: Sequence[str]) -> Column:
    """Return the label at a 1-based index in ``labels``, or null if it is out of range."""
    return recode(index, dict(enumerate(labels, 1)))
