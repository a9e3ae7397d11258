"""Operators that prepare a text corpus for language-model training.

All operators follow the same conventions. Null text is treated as empty, but stays null when an
operator rewrites it. Each input row, including duplicates, produces one output row unless the operator
is meant to filter or replicate rows. Other columns pass through, except that an output column overwrites
an input column of the same name. Empty input produces an empty result with the usual output schema.
"""

from tillcast.session import register_pickle_by_value

register_pickle_by_value(__name__)
