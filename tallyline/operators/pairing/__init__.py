"""Join two tables by key into row pairs, handling duplicate and skewed keys.

Joins follow SQL semantics: duplicate keys multiply rows, and null keys never match. Keys fall into three
categories, which affect the join strategy but never the result:

* most keys use a regular join;
* a *hot* key produces too many rows for one task, so it is split across tasks within that same join (``tiling``);
* a *many-to-many* hot key is frequent on both sides, so its rows are pre-aggregated before the join (``crowds``).

Throughout this package, the join key columns are ``left_key`` and ``right_key``, and the compared columns are
numbered ``left_0``, ``left_1`` and so on.
"""

from tallyline.operators.pairing.crowds import Crowds
from tallyline.operators.pairing.outcomes import Outcome, is_one_of, outcome_of
from tallyline.operators.pairing.pairs import Pairing
from tallyline.operators.pairing.tiling import TILE_ROWS

__all__ = ["TILE_ROWS", "Crowds", "Outcome", "Pairing", "is_one_of", "outcome_of"]
