"""Translation, validation and fuzzy matching of order line statuses."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    least,
    levenshtein,
    lit,
    struct,
    trim,
    try_element_at,
    upper,
    when,
)

# Mapping from source statuses to clean-layer values.
TRANSLATIONS = {
    "SHIPPED": "ENVIADO",
    "CANCELLED": "CANCELADO",
    "IN PROCESS": "EM PROCESSAMENTO",
    "RESOLVED": "RESOLVIDO",
    "DISPUTED": "EM DISPUTA",
    "ON HOLD": "EM ESPERA",
}
KNOWN_STATUSES = tuple(TRANSLATIONS)
# Non-terminal statuses, in which an order line is still awaiting action.
OPEN_STATUSES = ("IN PROCESS", "ON HOLD", "DISPUTED")


def translate_status(status: Column | str, upper_unknown: bool = False) -> Column:
    """Translate a status case-insensitively, without trimming. Unknown values pass through, optionally uppercased."""
    status_map = create_map(
        *[lit(value) for pair in TRANSLATIONS.items() for value in pair]
    )
    upper_status = upper(status)
    return coalesce(
        try_element_at(status_map, upper_status),
        upper_status if upper_unknown else status,
    )


def is_known_status(status: Column | str) -> Column:
    """Check whether a status has a translation; false for null input."""
    return coalesce(upper(status).isin(*KNOWN_STATUSES), lit(False))


def nearest_status(status: Column | str, max_edits: int = 2) -> Column:
    """Return the closest known status by edit distance, or null beyond ``max_edits``. Ties break alphabetically."""
    normalized_status = trim(upper(status))
    best_match = least(
        *[
            struct(
                levenshtein(normalized_status, lit(candidate)).alias("edits"),
                lit(candidate).alias("status"),
            )
            for candidate in KNOWN_STATUSES
        ]
    )
    return when(best_match["edits"] <= max_edits, best_match["status"])
