"""DuckDB SQL stating the answers of the queries SQL can express, over the
raw tables registered as views under their names.  Each statement sits
beside the code it checks; tests compare each query with its SQL."""

from postlens.operators.authors import AUTHOR_ACTIVITY_SQL
from postlens.operators.sessions import FLAG_ALLOWED_SQL, RECONCILE_ALLOW_LIST_SQL, USER_SESSIONS_SQL
from postlens.plans.ingest import AUDIT_ARCHIVE_SQL
from postlens.sources.feeds import ARCHIVE_REJECTS_SQL, FLATTEN_POSTS_SQL
from postlens.sources.lookups import (
    CITY_GAZETTEER_SQL,
    COUNTRY_ALIASES_SQL,
    LEXICON_SQL,
    PROFESSION_RULES_SQL,
    WORD_MODEL_SQL,
)

ORACLE_SQL: dict[str, str] = {
    "load_lexicon": LEXICON_SQL,
    "load_profession_rules": PROFESSION_RULES_SQL,
    "load_country_aliases": COUNTRY_ALIASES_SQL,
    "build_city_gazetteer": CITY_GAZETTEER_SQL,
    "assemble_word_model": WORD_MODEL_SQL,
    "flag_allowed": FLAG_ALLOWED_SQL,
    "reconcile_allow_list": RECONCILE_ALLOW_LIST_SQL,
    "user_sessions": USER_SESSIONS_SQL,
    "archive_rejects": ARCHIVE_REJECTS_SQL,
    "flatten_posts": FLATTEN_POSTS_SQL,
    "author_activity": AUTHOR_ACTIVITY_SQL,
    "audit_archive_ingest": AUDIT_ARCHIVE_SQL,
}
