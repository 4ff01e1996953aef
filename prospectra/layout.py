"""Layout configuration for admission-guide sites: URL paths, form fields and page labels."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

SCHEME = "https://"
HOME_PATH = "/index.php"
DETAIL_PATH = "/ar/dynamique/filiere.php?id="

# Entry pages of the Arabic section, and the substring that identifies links to that section.
ARABIC_ENTRY_PATHS = (
    "/ar/",
    "/ar/index.php",
    "/ar/dynamique/",
    "/ar/dynamique/index.php",
)
ARABIC_SECTION = "ar/"

# Fallback search endpoints, tried in order after the form's own action.
SEARCH_PATHS = (
    "/ar/dynamique/index_ar.php",
    "/dynamique/index_ar.php",
    "/ar/index_ar.php",
    "/index_ar.php",
)

# Search form: the track field name, the request parameter template, and the word ("choose") that marks placeholders.
TRACK_FIELD = "nbac"
SEARCH_PARAMS = "nbac=%s&univ=&inst=&spec="
PLACEHOLDER_WORD = "إختر"

# Search results link to the detail script either directly or through this popup function.
DETAIL_SCRIPT = "filiere.php"
POPUP_FUNCTION = "PopupCentrer"

# Keywords that identify a script as form-handling logic.
SCRIPT_LOGIC_KEYWORDS = ("function", "submit")

CODE_WIDTH = 5

# Default tracks keyed by form value, used when a crawl has no track list. Ids are prefixed with their track's value.
DEFAULT_TRACKS = {
    "1": "آداب",
    "2": "رياضيات",
    "3": "علوم تجريبية",
    "4": "إقتصاد وتصرف",
    "5": "العلوم التقنية",
    "6": "علوم الإعلامية",
    "7": "Other1",
    "8": "Other2",
    "9": "Other3",
}

# Programme codes that most sites offer, probed when a site's search form returns too few results.
KNOWN_CODES = tuple(
    str(code)
    for code in (
        *range(10101, 10109),
        *range(10118, 10125),
        10138,
        10139,
        10160,
        10162,
        10167,
        *range(10190, 10196),
        *range(10200, 10204),
    )
)

# The CSS class of a detail page's data table, and the label text for each field, in priority order.
DATA_TABLE_CLASS = "table"
FIELD_LABELS = {
    "university": "الجامعة",
    "governorate": "الولاية",
    "institution": "المؤسسة",
    "training_field": "مجال التكوين",
    "specialization": "الشعبة / الإجازة",
    "specializations": "التخصصات",
    "measure": "المقياس",
    "capacity_2025": "طاقة الإستعاب",
    "requires_test": "شعبة تتطلب إختبار",
    "geographic_distribution": "التنفيل الجغرافي",
    "conditions": "الشروط",
    "study_duration": "مدة الدراسة",
    "last_oriented_score_2024": "مجموع آخر موجه 2024",
}

# Labels that precede the address and phone number in the institution cell.
CONTACT_MARKERS = {"address": "العنوان", "phone": "الهاتف"}

# Captures a year and the next number after it, the score format in detail page scripts. Accepts any Unicode digits.
YEAR_SCORE_PATTERN = r"(?U)(20\d{2})[^\d]*(\d+(?:\.\d+)?)"

# The Arabic word for "yes", as it appears on pages.
YES = "نعم"

# Inclusive range of years for which the catalogue has scores.
FIRST_YEAR, LAST_YEAR = 2011, 2024


@dataclass(frozen=True)
class SiteRules:
    """Settings that vary by site or year, passed as an argument to the jobs that support them.

    ``search_paths`` are tried in order after the form's own action, and ``known_codes`` are probed. ``labels`` maps
    each page field to its label text, in priority order. A rebuilt catalogue keeps the scores for ``years``.
    """

    search_paths: Sequence[str] = SEARCH_PATHS
    known_codes: Sequence[str] = KNOWN_CODES
    labels: Mapping[str, str] = field(default_factory=FIELD_LABELS.copy)
    years: range = range(FIRST_YEAR, LAST_YEAR + 1)

    def __post_init__(self) -> None:
        if self.labels.keys() != FIELD_LABELS.keys():
            raise ValueError(
                f"There must be one label for each of {', '.join(FIELD_LABELS)}."
            )
        if not all(
            re.fullmatch(f"[0-9]{{{CODE_WIDTH}}}", code) for code in self.known_codes
        ):
            raise ValueError(f"A programme code has {CODE_WIDTH} digits.")


STANDARD_RULES = SiteRules()

# For the 2025 guides: more codes, and shorter labels ("capacity", "requires", "admitted") that tolerate rewording.
REVISED_RULES = SiteRules(
    search_paths=SEARCH_PATHS[::-1],
    known_codes=tuple(map(str, range(10101, 11000))),
    labels=FIELD_LABELS
    | {
        "capacity_2025": "طاقة",
        "requires_test": "تتطلب",
        "last_oriented_score_2024": "موجه",
    },
    years=range(FIRST_YEAR, 2026),
)
