"""Column -> Column helpers.  All are JVM-side expressions except ``text.normal_form``."""

from reelhouse.functions.numeric import round_half_even, runtime_bucket
from reelhouse.functions.parsing import (
    decade_of,
    lenient_float,
    lenient_int,
    parse_flag,
    split_list,
)

__all__ = [
    "decade_of",
    "lenient_float",
    "lenient_int",
    "parse_flag",
    "round_half_even",
    "runtime_bucket",
    "split_list",
]
