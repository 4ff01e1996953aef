"""Admission guide paths, codes and labels, duplicated here so that tests catch errors in the library's constants."""

ARABIC_ENTRY_PATHS = (
    "/ar/",
    "/ar/index.php",
    "/ar/dynamique/",
    "/ar/dynamique/index.php",
)
SEARCH_PATHS = (
    "/ar/dynamique/index_ar.php",
    "/dynamique/index_ar.php",
    "/ar/index_ar.php",
    "/index_ar.php",
)
SEARCH_PARAMS = "nbac=%s&univ=&inst=&spec="

KNOWN_CODES = """
    10101 10102 10103 10104 10105 10106 10107 10108 10118 10119 10120 10121 10122 10123 10124
    10138 10139 10160 10162 10167 10190 10191 10192 10193 10194 10195 10200 10201 10202 10203
""".split()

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
