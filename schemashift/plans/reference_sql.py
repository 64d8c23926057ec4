"""Reference SQL for the jobs whose result plain SQL can state.

Each constant is one DuckDB statement over views named after the tables
(``school``, ``teacher``, ..., ``target_users``). Tests run a job and its
statement over the same Parquet files and compare the rows. Ids that a job
leaves open (surrogate keys of users and role rows) have no statement.
Shared pieces (white-space trimming, the email, phone and level rules, and
the school validation) are spelled out once and reused.
"""

from __future__ import annotations

# Unicode white space, as one character class.
WS = r"[\s\x{0B}\x{85}\p{Z}]"
EMAIL_RE = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}$"
PHONE_RE = r"^\+?[1-9][0-9]{1,14}$"


def trim_ws(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def blank(x: str) -> str:
    return f"({x} IS NULL OR {trim_ws(x)} = '')"


def missing(x: str) -> str:
    return f"({x} IS NULL OR {x} = '')"


def email_fix(v: str) -> str:
    x = f"lower({v})"
    x = f"regexp_replace({x}, '@([^.]+)$', '@\\1.com')"
    x = f"regexp_replace({x}, '@@+', '@', 'g')"
    x = f"regexp_replace({x}, '{WS}+', '', 'g')"
    x = f"regexp_replace({x}, '@gmail\\.co$', '@gmail.com')"
    return f"regexp_replace({x}, '@yahoo\\.co$', '@yahoo.com')"


def email_cols(col: str) -> str:
    """Columns _ev (trimmed) and _efx (repair attempt) for an email column."""
    return f"{trim_ws(col)} AS _ev, {email_fix(trim_ws(col))} AS _efx"


EMAIL_CLEAN = f"""CASE WHEN _ev IS NULL OR _ev = '' THEN NULL
  WHEN regexp_matches(_ev, '{EMAIL_RE}') THEN _ev
  WHEN regexp_matches(_efx, '{EMAIL_RE}') THEN _efx END"""
EMAIL_STATUS = f"""CASE WHEN _ev IS NULL OR _ev = '' THEN 'missing'
  WHEN regexp_matches(_ev, '{EMAIL_RE}') THEN 'kept'
  WHEN regexp_matches(_efx, '{EMAIL_RE}') THEN 'repaired' ELSE 'invalid' END"""


def phone_cleaned(col: str) -> str:
    return f"regexp_replace({trim_ws(col)}, '[^0-9+]', '', 'g')"


def phone_convert(c: str) -> str:
    return f"""(CASE WHEN length({c}) = 10 AND {c} LIKE '0%' THEN '+254' || substr({c}, 2)
  WHEN length({c}) = 12 AND {c} LIKE '254%' THEN '+' || {c}
  WHEN (length({c}) = 13 AND {c} LIKE '+254%') OR coalesce(regexp_matches({c}, '{PHONE_RE}'), false) THEN {c} END)"""


def phone_repair(col: str, mode: str) -> str:
    c = phone_cleaned(col)
    if mode == "always":
        return phone_convert(c)
    return f"(CASE WHEN coalesce(regexp_matches({c}, '{PHONE_RE}'), false) THEN {c} ELSE {phone_convert(c)} END)"


LEVELS = [("pre primary", 1), ("primary", 2), ("junior secondary", 3), ("senior secondary", 4), ("nursery", 5)]
ALIASES = [("pre-primary", 1), ("preprimary", 1), ("pp", 1), ("primary", 2), ("pri", 2), ("junior", 3), ("jss", 3), ("secondary", 4), ("high", 4)]


def level_of(col: str) -> str:
    v = f"lower({trim_ws(col)})"
    arms = [f"WHEN {v} IS NULL OR {v} = '' THEN NULL"]
    arms += [f"WHEN {v} = '{n}' THEN {i}" for n, i in LEVELS + ALIASES]
    arms += [f"WHEN contains('{n}', {v}) OR contains({v}, '{n}') THEN {i}" for n, i in LEVELS]
    arms += [f"WHEN contains({v}, '{n}') THEN {i}" for n, i in ALIASES]
    return "(CASE " + " ".join(arms) + " END)"


def code_of(name: str, stamp: str = "0615") -> str:
    t = trim_ws(name)
    return (f"(CASE WHEN {t} IS NULL OR {t} = '' THEN NULL ELSE array_to_string(list_transform(list_slice("
            f"string_split_regex({t}, '{WS}+'), 1, 3), lambda w: upper(substr(w, 1, 3))), '') || '{stamp}' END)")


# ---------------------------------------------------------------- cleansing

REPAIR_EMAILS_SQL = f"""
WITH e AS (SELECT id, email, {email_cols('email')} FROM school)
SELECT id, email, {EMAIL_CLEAN} AS email_clean, {EMAIL_STATUS} AS status FROM e
"""

NORMALIZE_PHONES_SQL = f"""
WITH p AS (SELECT id, phone, {phone_repair('phone', 'if_invalid')} AS phone_clean FROM school)
SELECT id, phone, phone_clean,
  CASE WHEN {blank('phone')} THEN 'missing' WHEN phone_clean = phone THEN 'kept'
       WHEN phone_clean IS NOT NULL THEN 'repaired' ELSE 'invalid' END AS status
FROM p
"""

PHONE_DIGITS_SQL = """
SELECT id, phoneNumber, nullif(regexp_replace(phoneNumber, '[^0-9]', '', 'g'), '') AS phone_digits FROM teacher
"""

MAP_LEVELS_SQL = f"""
WITH l AS (SELECT id, schoolLevel, {level_of('schoolLevel')}::INT AS level_id FROM school)
SELECT id, schoolLevel, level_id,
  CASE WHEN {blank('schoolLevel')} THEN 'missing' WHEN level_id IS NOT NULL THEN 'mapped' ELSE 'unmapped' END AS status
FROM l
"""

COERCE_ENUM_SQL = f"""
WITH t AS (SELECT id, type, upper({trim_ws('type')}) AS u FROM school)
SELECT id, type,
  CASE WHEN u IN ('PRIVATE', 'PUBLIC', 'INTERNATIONAL') THEN u ELSE 'PRIVATE' END AS type_clean,
  CASE WHEN type IN ('PRIVATE', 'PUBLIC', 'INTERNATIONAL') THEN 'kept'
       WHEN u IN ('PRIVATE', 'PUBLIC', 'INTERNATIONAL') THEN 'repaired' ELSE 'imputed' END AS status
FROM t
"""

GENERATE_CODES_SQL = f"""
SELECT id, schoolCode,
  CASE WHEN {blank('schoolCode')} THEN {code_of('schoolName')} ELSE schoolCode END AS code,
  {blank('schoolCode')} AS generated
FROM school
"""

CLASSIFY_RELATIONSHIP_SQL = """
SELECT id, relationship,
  CASE WHEN lower(relationship) LIKE '%father%' OR lower(relationship) LIKE '%dad%' THEN 'FATHER'
       WHEN lower(relationship) LIKE '%mother%' OR lower(relationship) LIKE '%mom%' OR lower(relationship) LIKE '%mum%' THEN 'MOTHER'
       ELSE 'GUARDIAN' END AS type
FROM parent
"""

NORMALIZE_GENDER_SQL = """
SELECT DISTINCT id, gender,
  CASE WHEN lower(gender) LIKE '%female%' OR lower(gender) = 'f' THEN 'FEMALE' ELSE 'MALE' END AS gender_clean
FROM student
"""

_FEMALE_NAME = " OR ".join(f"lower(firstName) LIKE '%{k}%'" for k in ("mary", "jane", "grace", "faith", "mercy", "joy", "ann", "lucy"))
IMPUTE_BY_KEYWORD_SQL = f"""
WITH s AS (SELECT DISTINCT id, firstName, gender, upper({trim_ws('gender')}) AS g FROM student)
SELECT id, firstName, gender,
  CASE WHEN g IN ('MALE', 'FEMALE') THEN g WHEN {_FEMALE_NAME} THEN 'FEMALE' ELSE 'MALE' END AS gender_clean,
  NOT coalesce(g IN ('MALE', 'FEMALE'), false) AS imputed
FROM s
"""

IMPUTE_DATES_SQL = """
WITH s AS (SELECT DISTINCT id FROM student)
SELECT 'student' AS entity, id AS source_id, 'date_of_birth' AS field, TIMESTAMP '2012-01-01 00:00:00' AS value, true AS imputed FROM s
UNION ALL
SELECT 'student', id, 'enrollment_date', TIMESTAMP '2024-06-15 12:00:00', true FROM s
UNION ALL
SELECT 'teacher', id, 'employment_date', coalesce(createdAt, TIMESTAMP '2024-06-15 12:00:00'), createdAt IS NULL FROM teacher
"""

FLATTEN_LIST_SQL = """
SELECT id, CASE WHEN len(subjects) > 0 THEN array_to_string(subjects, ', ') END AS subject_specialization FROM teacher
"""

FIRST_TOKEN_SQL = f"""
SELECT id, schoolName,
  coalesce(nullif(regexp_extract(schoolName, '^{WS}*([^\\s\\x{{0B}}\\x{{85}}\\p{{Z}}]+)', 1), ''), 'School') AS admin_first_name
FROM school
"""

# ---------------------------------------------------------------- sources

TABLE_SCAN_SQL = "SELECT * FROM class_register WHERE status = 'ABSENT'"

QUERY_SOURCE_SQL = "SELECT id, email FROM teacher WHERE isDeleted = false"

EXTRACT_ACTIVE_SQL = """
SELECT id, schoolName, email, phone, schoolCode, schoolLevel, schoolMotto, schoolVision, country, county, logo,
       password, type, schoolAddress, CreatedAt, UpdatedAt, isActive, isVerified
FROM school WHERE isDeleted = false
"""

FILL_DEFAULTS_SQL = "SELECT id, coalesce(country, 'Kenya') AS country, coalesce(county, 'Nairobi') AS county FROM school"

SAMPLE_ROWS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, position::INT AS position, row_key, table_rows FROM (
  SELECT id AS row_key, row_number() OVER (ORDER BY id) AS position, count(*) OVER ()::BIGINT AS table_rows FROM {t}) WHERE position <= 1000"""
    for t in ("school", "teacher", "parent", "student", "class_register")
)

# ---------------------------------------------------------------- profiles

SOURCE = ("school", "teacher", "parent", "student", "class_register")
TARGET = ("target_users", "target_schools", "target_curriculums", "target_academic_years")

TABLE_CENSUS_SQL = " UNION ALL ".join(
    [f"SELECT 'source' AS database, '{t}' AS table_name, count(*)::BIGINT AS row_count FROM {t}" for t in SOURCE]
    + [f"SELECT 'target', '{t}', count(*)::BIGINT FROM {t}" for t in TARGET]
)

STATUS_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, count(*)::BIGINT AS total, count_if(isDeleted = false)::BIGINT AS active,
  count_if(isDeleted = true)::BIGINT AS deleted FROM {t}"""
    for t in ("school", "teacher", "parent", "student")
)

COMPLETENESS_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*)::BIGINT AS total, count_if({c} IS NOT NULL AND {c} <> '')::BIGINT AS present,
  CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count_if({c} IS NOT NULL AND {c} <> '') / count(*) END AS pct
FROM school WHERE isDeleted = false"""
    for c in ("schoolName", "email", "schoolCode")
)

FK_COVERAGE_SQL = """
WITH s AS (SELECT DISTINCT id FROM school WHERE isDeleted = false),
p AS (
  SELECT 'Teacher' AS entity, schoolId FROM teacher WHERE isDeleted = false
  UNION ALL SELECT 'Parent', schoolId FROM parent WHERE isDeleted = false
  UNION ALL SELECT 'Student', schoolId FROM student WHERE isDeleted = false),
e AS (SELECT * FROM (VALUES ('Teacher'), ('Parent'), ('Student')) v(entity)),
a AS (SELECT entity, count(*) AS total, count(p.schoolId) AS with_school, count(s.id) AS valid_school
      FROM p LEFT JOIN s ON p.schoolId = s.id GROUP BY entity)
SELECT e.entity, coalesce(total, 0)::BIGINT AS total, coalesce(with_school, 0)::BIGINT AS with_school,
  coalesce(valid_school, 0)::BIGINT AS valid_school, (coalesce(total, 0) - coalesce(valid_school, 0))::BIGINT AS orphaned,
  CASE WHEN coalesce(total, 0) = 0 THEN NULL ELSE 100.0 * with_school / total END AS with_school_pct,
  CASE WHEN coalesce(total, 0) = 0 THEN NULL ELSE 100.0 * valid_school / total END AS valid_school_pct
FROM e LEFT JOIN a USING (entity)
"""

VOLUME_ESTIMATE_SQL = """
WITH v AS (
  SELECT 'Teacher' AS entity, count(*)::BIGINT AS records FROM teacher WHERE isDeleted = false
  UNION ALL SELECT 'Parent', count(*)::BIGINT FROM parent WHERE isDeleted = false
  UNION ALL SELECT 'Student', count(*)::BIGINT FROM student WHERE isDeleted = false)
SELECT entity, records FROM v UNION ALL SELECT 'Total', sum(records)::BIGINT FROM v
"""

ROLE_DISTRIBUTION_SQL = """
SELECT type, count(*)::BIGINT AS user_count FROM target_users GROUP BY type ORDER BY user_count DESC, type ASC NULLS LAST
"""

ROLE_COUNTS_SQL = """
SELECT r.role, count(u.id)::BIGINT AS user_count
FROM (VALUES ('TEACHER'), ('PARENT'), ('STUDENT')) r(role) LEFT JOIN target_users u ON u.type = r.role
GROUP BY r.role
"""

TABLE_SET_DIFF_SQL = f"""
WITH c AS ({TABLE_CENSUS_SQL}),
s AS (SELECT table_name, row_count AS source_rows FROM c WHERE database = 'source'),
t AS (SELECT CASE WHEN starts_with(table_name, 'target_') THEN substr(table_name, 8) ELSE table_name END AS table_name,
             row_count AS target_rows FROM c WHERE database = 'target')
SELECT coalesce(s.table_name, t.table_name) AS table_name,
  CASE WHEN s.source_rows IS NULL THEN 'target_only' WHEN t.target_rows IS NULL THEN 'source_only' ELSE 'common' END AS side,
  s.source_rows, t.target_rows
FROM s FULL OUTER JOIN t ON s.table_name = t.table_name
"""

RECONCILE_COUNTS_SQL = """
WITH src AS (
  SELECT 'schools' AS entity, (SELECT count(*) FROM school WHERE isDeleted = false) AS s,
         (SELECT count(*) FROM target_schools) AS t
  UNION ALL SELECT 'teachers', (SELECT count(*) FROM teacher WHERE isDeleted = false), (SELECT count(*) FROM target_users WHERE type = 'TEACHER')
  UNION ALL SELECT 'parents', (SELECT count(*) FROM parent WHERE isDeleted = false), (SELECT count(*) FROM target_users WHERE type = 'PARENT')
  UNION ALL SELECT 'students', (SELECT count(*) FROM student WHERE isDeleted = false), (SELECT count(*) FROM target_users WHERE type = 'STUDENT')),
allc AS (SELECT * FROM src UNION ALL
  SELECT 'users', (SELECT sum(s) FROM src WHERE entity IN ('teachers', 'parents', 'students')), (SELECT count(*) FROM target_users))
SELECT entity, s::BIGINT AS source_count, t::BIGINT AS target_count, (t - s)::BIGINT AS difference,
  CAST(t::BIGINT AS VARCHAR) || '/' || CAST(s::BIGINT AS VARCHAR) AS progress, t = s AS matches
FROM allc
"""

STATUS_CHECK_SQL = f"""
WITH r AS ({RECONCILE_COUNTS_SQL}), c AS ({ROLE_COUNTS_SQL})
SELECT 'reconcile' AS section, entity AS name, source_count, target_count, progress FROM r
UNION ALL
SELECT 'roles', role, NULL::BIGINT, user_count, NULL::VARCHAR FROM c
"""

READINESS_REPORT_SQL = f"""
WITH census AS ({TABLE_CENSUS_SQL}), status AS ({STATUS_PROFILE_SQL}), comp AS ({COMPLETENESS_PROFILE_SQL}),
fk AS ({FK_COVERAGE_SQL}), vol AS ({VOLUME_ESTIMATE_SQL})
SELECT 'census' AS section, database || '.' || table_name AS entity, 'row_count' AS metric, row_count::DOUBLE AS value FROM census
UNION ALL SELECT 'status', table_name, 'total', total::DOUBLE FROM status
UNION ALL SELECT 'status', table_name, 'active', active::DOUBLE FROM status
UNION ALL SELECT 'status', table_name, 'deleted', deleted::DOUBLE FROM status
UNION ALL SELECT 'completeness', 'school', column_name || '_present', present::DOUBLE FROM comp
UNION ALL SELECT 'completeness', 'school', column_name || '_pct', pct FROM comp
UNION ALL SELECT 'fk', entity, 'total', total::DOUBLE FROM fk
UNION ALL SELECT 'fk', entity, 'with_school', with_school::DOUBLE FROM fk
UNION ALL SELECT 'fk', entity, 'valid_school', valid_school::DOUBLE FROM fk
UNION ALL SELECT 'fk', entity, 'orphaned', orphaned::DOUBLE FROM fk
UNION ALL SELECT 'fk', entity, 'with_school_pct', with_school_pct FROM fk
UNION ALL SELECT 'fk', entity, 'valid_school_pct', valid_school_pct FROM fk
UNION ALL SELECT 'volume', entity, 'records', records::DOUBLE FROM vol
"""

# ---------------------------------------------------------------- quality

REQUIRED_FIELDS_SQL = """
SELECT id AS source_id, 'schoolName' AS field, 'error' AS severity FROM school WHERE isDeleted = false AND (schoolName IS NULL OR schoolName = '')
UNION ALL SELECT id, 'email', 'warning' FROM school WHERE isDeleted = false AND (email IS NULL OR email = '')
UNION ALL SELECT id, 'schoolCode', 'warning' FROM school WHERE isDeleted = false AND (schoolCode IS NULL OR schoolCode = '')
"""

ORPHAN_CHECK_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS entity, x.id, x.schoolId AS school_id,
  CASE WHEN x.schoolId IS NULL OR x.schoolId = '' THEN 'no_school' WHEN s.id IS NOT NULL THEN 'valid' ELSE 'dangling' END AS school_status
FROM {t} x LEFT JOIN (SELECT DISTINCT id FROM school WHERE isDeleted = false) s ON x.schoolId = s.id WHERE x.isDeleted = false"""
    for t in ("teacher", "parent", "student")
)

OPTIONAL_ORPHAN_CHECK_SQL = """
WITH st AS (SELECT DISTINCT id, parentId FROM student WHERE isDeleted = false AND parentId IS NOT NULL),
p AS (SELECT id, max(CASE WHEN isDeleted = false THEN 1 ELSE 0 END) AS live FROM parent GROUP BY id)
SELECT st.id AS student_id, st.parentId AS parent_id, CASE WHEN p.id IS NULL THEN 'missing' ELSE 'deleted' END AS reason
FROM st LEFT JOIN p ON st.parentId = p.id WHERE coalesce(p.live, 0) = 0
"""

PREFLIGHT_REPORT_SQL = f"""
WITH rf AS ({REQUIRED_FIELDS_SQL}), oc AS ({ORPHAN_CHECK_SQL}), op AS ({OPTIONAL_ORPHAN_CHECK_SQL}),
issues AS (
  SELECT 'School' AS entity, source_id,
    CASE field WHEN 'schoolName' THEN 'missing_name' WHEN 'email' THEN 'missing_email' ELSE 'missing_code' END AS rule, severity FROM rf
  UNION ALL SELECT DISTINCT CASE entity WHEN 'teacher' THEN 'Teacher' WHEN 'parent' THEN 'Parent' ELSE 'Student' END, id,
    CASE school_status WHEN 'no_school' THEN 'no_school' ELSE 'dangling_school' END, 'error' FROM oc WHERE school_status <> 'valid'
  UNION ALL SELECT 'Student', student_id, 'missing_parent', 'error' FROM op),
counts AS (SELECT entity, rule, severity, count(*)::BIGINT AS issue_count FROM issues GROUP BY entity, rule, severity)
SELECT *, CASE WHEN (SELECT count(*) FROM counts WHERE severity = 'error') > 0 THEN 'stop' ELSE 'go' END AS verdict FROM counts
"""

EXISTS_IN_TARGET_SQL = """
WITH e AS (SELECT email FROM teacher WHERE isDeleted = false UNION SELECT email FROM parent WHERE isDeleted = false)
SELECT email, email IN (SELECT email FROM target_users WHERE email IS NOT NULL) AS in_target FROM e WHERE email IS NOT NULL
"""

ACTIVE_CURRICULA_SQL = "SELECT id, name, alias, grade_system_id FROM target_curriculums WHERE is_active = true ORDER BY name, id"

MULTI_FK_AUDIT_SQL = """
SELECT s.id AS school_id, 'curriculum' AS "check", s.curriculum_id AS value FROM target_schools s
  WHERE s.curriculum_id IS NULL OR s.curriculum_id NOT IN (SELECT id FROM target_curriculums)
UNION ALL SELECT id, 'level', level_id FROM target_schools WHERE level_id IS NULL OR level_id NOT IN (1, 2, 3, 4, 5)
UNION ALL SELECT id, 'grade_system', grade_system_id FROM target_schools
  WHERE grade_system_id IS NOT NULL AND grade_system_id NOT IN (SELECT grade_system_id FROM target_curriculums WHERE grade_system_id IS NOT NULL)
"""

VALIDATE_PEOPLE_SQL = f"""
WITH t AS (SELECT 'teacher' AS entity, id, schoolId, firstName, lastName, {email_cols('email')}, {phone_repair('phoneNumber', 'always')} AS phone_clean
           FROM teacher WHERE isDeleted = false
           UNION ALL
           SELECT 'parent', id, schoolId, firstName, lastName, {email_cols('email')}, {phone_repair('phoneNumber', 'always')}
           FROM parent WHERE isDeleted = false),
s AS (SELECT DISTINCT 'student' AS entity, id, schoolId, firstName, lastName FROM student WHERE isDeleted = false)
SELECT entity, id, NOT ({missing('id')} OR {missing('schoolId')} OR {blank('firstName')} OR {blank('lastName')}) AS is_valid,
  {EMAIL_CLEAN} AS email_clean, phone_clean FROM t
UNION ALL
SELECT entity, id, NOT ({missing('id')} OR {missing('schoolId')} OR {blank('firstName')} OR {blank('lastName')}), NULL, NULL FROM s
"""

VALIDATE_ROLE_RULES_SQL = f"""
SELECT DISTINCT 'student' AS entity, id, CASE WHEN {blank('studentAdmissionNumber')} THEN 1 ELSE 0 END AS error_count,
  (CASE WHEN coalesce(upper({trim_ws('gender')}) IN ('MALE', 'FEMALE'), false) THEN 0 ELSE 1 END + 1
   + CASE WHEN {blank('parentId')} THEN 1 ELSE 0 END) AS warning_count
FROM student WHERE isDeleted = false
UNION ALL SELECT 'parent', id, 0, CASE WHEN {blank('relationship')} THEN 1 ELSE 0 END FROM parent WHERE isDeleted = false
UNION ALL SELECT 'teacher', id, 0, 1 + CASE WHEN createdAt IS NULL THEN 1 ELSE 0 END FROM teacher WHERE isDeleted = false
"""

# ---------------------------------------------------------------- school validation and load

SCHOOL_CHECKS_CTE = f"""
sx AS (
  SELECT s.*, {email_cols('email')},
    NOT {blank('phone')} AS _pp,
    coalesce(regexp_matches({phone_cleaned('phone')}, '{PHONE_RE}'), false) AS _pv,
    {phone_repair('phone', 'if_invalid')} AS _pfix,
    {level_of('schoolLevel')} AS _lvl,
    upper({trim_ws('type')}) AS _tu,
    {blank('schoolCode')} AS _cb
  FROM school s WHERE isDeleted = false),
sy AS (
  SELECT *, {EMAIL_STATUS} AS _es, {EMAIL_CLEAN} AS _ec FROM sx),
sv AS (
  SELECT *,
    (CASE WHEN {missing('id')} THEN 1 ELSE 0 END + CASE WHEN {missing('schoolName')} THEN 1 ELSE 0 END
     + CASE WHEN {missing('email')} THEN 1 ELSE 0 END + CASE WHEN {missing('phone')} THEN 1 ELSE 0 END
     + CASE WHEN _es = 'invalid' THEN 1 ELSE 0 END
     + CASE WHEN _pp AND NOT _pv AND _pfix IS NULL THEN 1 ELSE 0 END
     + CASE WHEN {blank('schoolLevel')} THEN 1 ELSE 0 END
     + CASE WHEN NOT {blank('schoolLevel')} AND _lvl IS NULL THEN 1 ELSE 0 END)::INT AS error_count,
    (CASE WHEN _es IN ('repaired', 'invalid') THEN 1 ELSE 0 END + CASE WHEN _es = 'repaired' THEN 1 ELSE 0 END
     + CASE WHEN _pp AND NOT _pv THEN 1 ELSE 0 END + CASE WHEN _pp AND NOT _pv AND _pfix IS NOT NULL THEN 1 ELSE 0 END
     + CASE WHEN coalesce(_tu IN ('PRIVATE', 'PUBLIC', 'INTERNATIONAL'), false) THEN 0 ELSE 1 END
     + CASE WHEN _cb THEN 1 ELSE 0 END)::INT AS warning_count,
    CASE WHEN _es IN ('kept', 'repaired') THEN _ec ELSE email END AS email_fixed,
    coalesce(_pfix, phone) AS phone_fixed,
    CASE WHEN _tu IN ('PRIVATE', 'PUBLIC', 'INTERNATIONAL') THEN _tu ELSE 'PRIVATE' END AS type_fixed,
    CASE WHEN _cb THEN {code_of('schoolName')} ELSE schoolCode END AS code_fixed,
    _lvl::INT AS level_fixed
  FROM sy),
loaded AS (
  SELECT *, row_number() OVER (ORDER BY CreatedAt ASC NULLS LAST, id) AS load_pos FROM sv WHERE error_count = 0)
"""

VALIDATE_SCHOOLS_SQL = f"""
WITH {SCHOOL_CHECKS_CTE}
SELECT id, error_count = 0 AS is_valid, error_count, warning_count, email_fixed AS email, phone_fixed AS phone,
  type_fixed AS type, code_fixed AS government_code, level_fixed AS level_id FROM sv
"""

QUARANTINE_SPLIT_SQL = f"""
WITH {SCHOOL_CHECKS_CTE}
SELECT id, CASE WHEN error_count = 0 THEN 'load' ELSE 'quarantine' END AS routed, error_count, warning_count FROM sv
"""

PROJECT_SCHOOLS_SQL = f"""
WITH {SCHOOL_CHECKS_CTE}
SELECT id AS source_id, schoolName AS name, email_fixed AS email, phone_fixed AS phone_number, code_fixed AS government_code,
  type_fixed AS type, level_fixed AS level_id, schoolAddress AS address, logo, schoolMotto AS motto, schoolVision AS vision_statement,
  coalesce(country, 'Kenya') AS country, coalesce(county, 'Nairobi') AS county, 1::BIGINT AS curriculum_id, 1::BIGINT AS grade_system_id,
  isActive AS is_active, isVerified AS is_verified, isDeleted AS is_deleted, true AS onboarded, CreatedAt AS created_at, UpdatedAt AS updated_at
FROM loaded
"""

ASSIGN_SURROGATE_KEYS_SQL = f"""
WITH {SCHOOL_CHECKS_CTE}
SELECT id AS source_id, ((SELECT coalesce(max(id), 0) FROM target_schools) + load_pos)::BIGINT AS id FROM loaded
"""


def _tag(col: str, tag: str) -> str:
    """Insert ``tag`` before the last @ of ``col`` (whole value when no @)."""
    return (f"(CASE WHEN contains({col}, '@') THEN regexp_extract({col}, '^(.*)@', 1) || {tag} || regexp_extract({col}, '(@[^@]*)$', 1) "
            f"ELSE {col} || {tag} END)")


UNIQUIFY_BY_ID_SQL = f"""
WITH {SCHOOL_CHECKS_CTE},
r AS (SELECT id, email_fixed AS e, code_fixed AS c, load_pos,
        row_number() OVER (PARTITION BY email_fixed ORDER BY load_pos) AS ne,
        row_number() OVER (PARTITION BY code_fixed ORDER BY load_pos) AS nc FROM loaded)
SELECT id AS source_id,
  CASE WHEN e IS NULL THEN NULL WHEN ne > 1 OR e IN (SELECT email FROM target_schools WHERE email IS NOT NULL)
       THEN {_tag('e', "'+school' || id")} ELSE e END AS email_final,
  CASE WHEN c IS NULL THEN NULL WHEN nc > 1 OR c IN (SELECT government_code FROM target_schools WHERE government_code IS NOT NULL)
       THEN c || '_' || id ELSE c END AS government_code_final
FROM r
"""

_ADMINS_CTE = f"""
a AS (SELECT id, schoolName, email_fixed AS e, password, phone_fixed, load_pos,
        row_number() OVER (PARTITION BY email_fixed ORDER BY load_pos) AS n
      FROM loaded WHERE NOT {blank('email_fixed')} AND password IS NOT NULL AND password <> ''),
b AS (SELECT *, {_tag('e', "'+admin' || id")} AS tagged,
        e IN (SELECT email FROM target_users WHERE email IS NOT NULL) AS in_target FROM a),
c AS (SELECT *, tagged IN (SELECT email FROM target_users WHERE email IS NOT NULL UNION SELECT e FROM a) AS tag_taken FROM b),
f AS (SELECT *, CASE WHEN NOT in_target AND n = 1 THEN e WHEN NOT tag_taken THEN tagged
                     ELSE {_tag('e', "'+admin' || id || '06151200'")} END AS email_final FROM c)
"""

DERIVE_ADMINS_SQL = f"""
WITH {SCHOOL_CHECKS_CTE}, {_ADMINS_CTE}
SELECT 'school_admin_' || id AS source_id, id AS school_source_id,
  coalesce(nullif(regexp_extract(schoolName, '^{WS}*([^\\s\\x{{0B}}\\x{{85}}\\p{{Z}}]+)', 1), ''), 'School') AS first_name,
  'Admin' AS last_name, 'SCHOOL_ADMIN' AS type, email_final AS email, password,
  nullif(regexp_replace(phone_fixed, '[^0-9]', '', 'g'), '') AS phone_number, true AS is_main, 'Principal' AS position
FROM f
"""

UNIQUIFY_ADMIN_EMAIL_SQL = f"""
WITH {SCHOOL_CHECKS_CTE}, {_ADMINS_CTE}
SELECT 'school_admin_' || id AS source_id, email_final FROM f
"""

ENSURE_ACADEMIC_YEARS_SQL = f"""
WITH {SCHOOL_CHECKS_CTE}
SELECT id AS school_ref, '2024/2025' AS name, TIMESTAMP '2024-01-01 00:00:00' AS start_date,
  TIMESTAMP '2024-12-31 00:00:00' AS end_date, true AS is_active, true AS created FROM loaded
"""

_CURRICULUM_KEYWORDS = [(("kenyan", "8-4-4"), 100), (("cambridge", "igcse"), 90), (("ib", "international baccalaureate"), 85),
                        (("american", "us"), 80), (("primary", "elementary"), 70), (("secondary", "high school"), 70),
                        (("kindergarten", "pre-school"), 60)]
_LEVEL_TERMS = [(("primary", "elementary"), 70), (("secondary", "high"), 70), (("pre", "kg"), 60)]
_SCORE = " + ".join(
    [f"CASE WHEN coalesce(contains(lower(c.name), '{w}'), false) OR coalesce(contains(lower(l.schoolName), '{w}'), false) THEN {wt}.0 ELSE 0.0 END"
     for ws, wt in _CURRICULUM_KEYWORDS for w in ws]
    + [f"CASE WHEN coalesce(contains(lower(l.schoolLevel), '{w}'), false) THEN {wt / 2.0} ELSE 0.0 END" for ws, wt in _LEVEL_TERMS for w in ws]
)

SCORE_CANDIDATES_SQL = f"""
WITH {SCHOOL_CHECKS_CTE}
SELECT l.id AS school_source_id, c.id AS curriculum_id, ({_SCORE})::DOUBLE AS score
FROM loaded l, (SELECT * FROM target_curriculums WHERE is_active = true) c
"""

BEST_MATCH_SQL = f"""
WITH sc AS ({SCORE_CANDIDATES_SQL}),
r AS (SELECT sc.*, row_number() OVER (PARTITION BY school_source_id ORDER BY score DESC, c.name, c.id) AS k
      FROM sc JOIN target_curriculums c ON c.id = sc.curriculum_id)
SELECT school_source_id, curriculum_id, score FROM r WHERE k = 1
"""

_PEOPLE_MAPPED = """
mapped AS (SELECT id FROM loaded)
"""

PROJECT_TEACHERS_SQL = f"""
WITH {SCHOOL_CHECKS_CTE}
SELECT t.id AS source_id, t.schoolId AS school_source_id,
  CASE WHEN len(t.subjects) > 0 THEN array_to_string(t.subjects, ', ') END AS subject_specialization,
  coalesce(t.createdAt, TIMESTAMP '2024-06-15 12:00:00') AS employment_date, NULL::VARCHAR AS qualification,
  NOT coalesce(t.isLoginBarred, false) AS is_active, false AS is_deleted
FROM teacher t JOIN loaded l ON t.schoolId = l.id WHERE t.isDeleted = false
"""

PROJECT_PARENTS_SQL = f"""
WITH {SCHOOL_CHECKS_CTE}
SELECT p.id AS source_id, p.schoolId AS school_source_id,
  CASE WHEN lower(p.relationship) LIKE '%father%' OR lower(p.relationship) LIKE '%dad%' THEN 'FATHER'
       WHEN lower(p.relationship) LIKE '%mother%' OR lower(p.relationship) LIKE '%mom%' OR lower(p.relationship) LIKE '%mum%' THEN 'MOTHER'
       ELSE 'GUARDIAN' END AS type,
  NULL::VARCHAR AS occupation, NULL::VARCHAR AS address
FROM parent p JOIN loaded l ON p.schoolId = l.id WHERE p.isDeleted = false
"""

PROJECT_STUDENTS_SQL = f"""
WITH {SCHOOL_CHECKS_CTE}
SELECT DISTINCT st.id AS source_id, st.schoolId AS school_source_id, st.studentAdmissionNumber AS admission_number,
  CASE WHEN lower(st.gender) LIKE '%female%' OR lower(st.gender) = 'f' THEN 'FEMALE' ELSE 'MALE' END AS gender,
  TIMESTAMP '2012-01-01 00:00:00' AS date_of_birth, TIMESTAMP '2024-06-15 12:00:00' AS enrollment_date,
  'Migrated Class - ' || coalesce(st.classId, 'Default') AS class_name, true AS is_enrolled, true AS is_active, false AS is_deleted
FROM student st JOIN loaded l ON st.schoolId = l.id WHERE st.isDeleted = false AND NOT {blank('st.studentAdmissionNumber')}
"""

PROJECT_USERS_SQL = """
SELECT 'TEACHER' AS type, id AS source_id, firstName AS first_name, middleName AS middle_name, lastName AS last_name, email,
  nullif(regexp_replace(phoneNumber, '[^0-9]', '', 'g'), '') AS phone_number, password,
  (password IS NOT NULL AND password <> '') AS is_password_set, profileImage AS profile_picture, true AS is_active, false AS is_verified, 'Kenya' AS country
FROM teacher WHERE isDeleted = false
UNION ALL
SELECT 'PARENT', id, firstName, middleName, lastName, email, nullif(regexp_replace(phoneNumber, '[^0-9]', '', 'g'), ''), password,
  (password IS NOT NULL AND password <> ''), profileImage, true, false, 'Kenya'
FROM parent WHERE isDeleted = false
UNION ALL
SELECT DISTINCT 'STUDENT', id, firstName, middleName, lastName, NULL, NULL, NULL, false, profileImage, true, false, 'Kenya'
FROM student WHERE isDeleted = false
"""

_STUDENTS_LOADABLE = f"""
sl AS (SELECT DISTINCT st.id, st.schoolId, st.firstName FROM student st JOIN loaded l ON st.schoolId = l.id
       WHERE st.isDeleted = false AND NOT {blank('st.studentAdmissionNumber')})
"""

UNIFY_PEOPLE_SQL = f"""
WITH {SCHOOL_CHECKS_CTE}, {_ADMINS_CTE}, {_STUDENTS_LOADABLE}
SELECT 'SCHOOL_ADMIN' AS type, 'school_admin_' || id AS source_id, id AS school_source_id,
  coalesce(nullif(regexp_extract(schoolName, '^{WS}*([^\\s\\x{{0B}}\\x{{85}}\\p{{Z}}]+)', 1), ''), 'School') AS first_name,
  'Admin' AS last_name, email_final AS email, nullif(regexp_replace(phone_fixed, '[^0-9]', '', 'g'), '') AS phone_number FROM f
UNION ALL
SELECT 'TEACHER', t.id, t.schoolId, t.firstName, t.lastName, t.email, nullif(regexp_replace(t.phoneNumber, '[^0-9]', '', 'g'), '')
FROM teacher t JOIN loaded l ON t.schoolId = l.id WHERE t.isDeleted = false
UNION ALL
SELECT 'PARENT', p.id, p.schoolId, p.firstName, p.lastName, p.email, nullif(regexp_replace(p.phoneNumber, '[^0-9]', '', 'g'), '')
FROM parent p JOIN loaded l ON p.schoolId = l.id WHERE p.isDeleted = false
UNION ALL
SELECT 'STUDENT', sl.id, sl.schoolId, st.firstName, st.lastName, NULL, NULL
FROM sl JOIN (SELECT DISTINCT id, firstName, lastName FROM student) st ON st.id = sl.id
"""

LOAD_ORDER_SQL = f"""
WITH {SCHOOL_CHECKS_CTE}, {_ADMINS_CTE},
u AS (
  SELECT 'SCHOOL_ADMIN' AS type, 0 AS o, 'school_admin_' || f.id AS source_id, l.CreatedAt AS kts, f.id AS k1, NULL::VARCHAR AS k2
  FROM f JOIN loaded l ON l.id = f.id
  UNION ALL SELECT 'TEACHER', 1, t.id, NULL, t.schoolId, t.firstName FROM teacher t JOIN loaded l ON t.schoolId = l.id WHERE t.isDeleted = false
  UNION ALL SELECT 'PARENT', 2, p.id, NULL, p.schoolId, p.firstName FROM parent p JOIN loaded l ON p.schoolId = l.id WHERE p.isDeleted = false
  UNION ALL SELECT DISTINCT 'STUDENT', 3, st.id, NULL::TIMESTAMP, st.schoolId, st.firstName FROM student st JOIN loaded l ON st.schoolId = l.id
    WHERE st.isDeleted = false AND NOT {blank('st.studentAdmissionNumber')})
SELECT type, source_id, row_number() OVER (ORDER BY o, kts ASC NULLS LAST, k1 ASC NULLS LAST, k2 ASC NULLS LAST, source_id)::BIGINT AS load_rank FROM u
"""

# ---------------------------------------------------------------- outcomes and run statistics

# First failing school rule, in the order the validation lists its rules.
_SCHOOL_REASON = f"""CASE WHEN error_count = 0 THEN NULL
  WHEN {missing('id')} THEN 'missing_id' WHEN {missing('schoolName')} THEN 'missing_name'
  WHEN {missing('email')} THEN 'missing_email' WHEN {missing('phone')} THEN 'missing_phone'
  WHEN _es = 'invalid' THEN 'unrepairable_email' WHEN _pp AND NOT _pv AND _pfix IS NULL THEN 'unrepairable_phone'
  WHEN {blank('schoolLevel')} THEN 'missing_level' ELSE 'unmapped_level' END"""

# Outcome of every active school and person (``oc``), people remapped to
# loaded schools (``pm``), and students whose admission number an earlier
# student of the same school holds (``pk.k > 1``).
_OUTCOMES_CTE = f"""
pa AS (
  SELECT 'teacher' AS entity, id, schoolId, NULL::VARCHAR AS adm, NULL::VARCHAR AS fn, NULL::VARCHAR AS parent_ref FROM teacher WHERE isDeleted = false
  UNION ALL SELECT 'parent', id, schoolId, NULL, NULL, NULL FROM parent WHERE isDeleted = false
  UNION ALL SELECT DISTINCT 'student', id, schoolId, studentAdmissionNumber, firstName, parentId FROM student WHERE isDeleted = false),
pm AS (
  SELECT pa.*, CASE WHEN schoolId IS NULL OR schoolId = '' THEN 'missing_id'
                    WHEN schoolId IN (SELECT id FROM loaded) THEN 'mapped' ELSE 'unmapped' END AS remap
  FROM pa),
pk AS (
  SELECT id, row_number() OVER (PARTITION BY schoolId, adm ORDER BY fn ASC NULLS LAST, id) AS k
  FROM pm WHERE entity = 'student' AND remap = 'mapped' AND NOT {blank('adm')}),
po AS (
  SELECT pm.entity, pm.id AS source_id, pm.schoolId AS school_source_id, pm.parent_ref,
    CASE WHEN remap <> 'mapped' THEN 'failed' WHEN entity = 'student' AND {blank('adm')} THEN 'invalid'
         WHEN coalesce(pk.k, 1) > 1 THEN 'failed' ELSE 'migrated' END AS status,
    CASE WHEN remap = 'missing_id' THEN 'missing_school_id' WHEN remap = 'unmapped' THEN 'school_not_migrated'
         WHEN entity = 'student' AND {blank('adm')} THEN 'missing_admission_number'
         WHEN coalesce(pk.k, 1) > 1 THEN 'duplicate_admission_number' END AS reason
  FROM pm LEFT JOIN pk ON pm.entity = 'student' AND pk.id = pm.id),
oc AS (
  SELECT 'school' AS entity, id AS source_id, CASE WHEN error_count = 0 THEN 'migrated' ELSE 'invalid' END AS status,
    {_SCHOOL_REASON} AS reason FROM sv
  UNION ALL SELECT entity, source_id, status, reason FROM po),
lk AS (
  SELECT s.source_id AS student_ref, s.school_source_id, p.source_id AS parent_ref FROM po s
  JOIN po p ON p.entity = 'parent' AND p.status = 'migrated' AND p.source_id = s.parent_ref
  WHERE s.entity = 'student' AND s.status = 'migrated')
"""

MIGRATE_DRY_RUN_SQL = f"""
WITH {SCHOOL_CHECKS_CTE}, {_OUTCOMES_CTE}
SELECT entity, source_id, status, reason FROM oc
"""

MIGRATE_ALL_SQL = MIGRATE_DRY_RUN_SQL
# A resumed run ends with the outcomes of one uninterrupted run.
MIGRATE_RESUME_SQL = MIGRATE_DRY_RUN_SQL

REMAP_FOREIGN_KEY_SQL = f"""
WITH {SCHOOL_CHECKS_CTE}, {_OUTCOMES_CTE}
SELECT pm.entity, pm.id, pm.schoolId AS school_source_id, pm.remap AS outcome,
  CASE WHEN pm.remap = 'mapped' THEN ((SELECT coalesce(max(id), 0) FROM target_schools) + l.load_pos)::BIGINT END AS new_school_id
FROM pm LEFT JOIN loaded l ON pm.remap = 'mapped' AND l.id = pm.schoolId
"""

STEP_STATS_SQL = f"""
WITH {SCHOOL_CHECKS_CTE}, {_ADMINS_CTE}, {_OUTCOMES_CTE},
per AS (SELECT entity, count_if(status = 'migrated') AS n_m, count_if(status = 'invalid') AS n_i, count_if(status = 'failed') AS n_f
        FROM oc GROUP BY entity),
e AS (SELECT * FROM (VALUES ('school'), ('teacher'), ('parent'), ('student')) v(entity))
SELECT e.entity, coalesce(n_m, 0)::BIGINT AS migrated, coalesce(n_i, 0)::BIGINT AS invalid, coalesce(n_f, 0)::BIGINT AS failed,
  (coalesce(n_m, 0) + coalesce(n_i, 0) + coalesce(n_f, 0))::BIGINT AS total,
  (CASE WHEN e.entity = 'school' THEN (SELECT count(*) FROM f) ELSE 0 END)::BIGINT AS admins,
  (CASE WHEN e.entity = 'student' THEN (SELECT count(*) FROM lk) ELSE 0 END)::BIGINT AS links,
  (CASE WHEN coalesce(n_m, 0) + coalesce(n_f, 0) > 0 THEN 100.0 * n_m / (coalesce(n_m, 0) + coalesce(n_f, 0)) ELSE 0.0 END)::DOUBLE AS success_rate
FROM e LEFT JOIN per USING (entity)
"""

RUN_VERDICT_SQL = f"""
WITH {SCHOOL_CHECKS_CTE}, {_OUTCOMES_CTE}
SELECT count_if(status = 'migrated')::BIGINT AS migrated, count_if(status = 'failed')::BIGINT AS failed,
  count_if(status = 'failed') = 0 AND count_if(status = 'migrated') > 0 AS success
FROM oc
"""

RUN_SUMMARY_SQL = f"""
WITH {SCHOOL_CHECKS_CTE}, {_ADMINS_CTE}, {_OUTCOMES_CTE}
SELECT 'mapped_school' AS metric, (SELECT count(*) FROM loaded)::BIGINT AS value
UNION ALL SELECT 'mapped_school_admin', (SELECT count(*) FROM f)::BIGINT
UNION ALL SELECT 'mapped_' || e, (SELECT count(*) FROM po WHERE entity = e AND status = 'migrated')::BIGINT
  FROM (VALUES ('teacher'), ('parent'), ('student')) v(e)
UNION ALL SELECT 'errors', ((SELECT sum(error_count) FROM sv) + (SELECT count(*) FROM po WHERE status <> 'migrated'))::BIGINT
UNION ALL SELECT 'warnings', (SELECT sum(warning_count) FROM sv)::BIGINT
UNION ALL SELECT 'schools_with_curriculum', (SELECT count(*) FROM loaded)::BIGINT
"""

SCHOOL_ROLLUP_SQL = f"""
WITH {SCHOOL_CHECKS_CTE}, {_OUTCOMES_CTE},
per AS (
  SELECT l.id AS school_source_id,
    count(DISTINCT CASE WHEN po.entity = 'teacher' THEN po.source_id END) AS t,
    count(DISTINCT CASE WHEN po.entity = 'parent' THEN po.source_id END) AS p,
    count(DISTINCT CASE WHEN po.entity = 'student' THEN po.source_id END) AS s,
    count(DISTINCT CASE WHEN po.entity = 'student' AND po.source_id NOT IN (SELECT student_ref FROM lk) THEN po.source_id END) AS swp
  FROM loaded l LEFT JOIN po ON po.school_source_id = l.id AND po.status = 'migrated'
  GROUP BY l.id)
SELECT school_source_id, 1::BIGINT AS curriculum_id, t::BIGINT AS teachers, p::BIGINT AS parents, s::BIGINT AS students,
  swp::BIGINT AS students_without_parent,
  list_filter([CASE WHEN t = 0 THEN 'no_teachers' END, CASE WHEN s = 0 THEN 'no_students' END,
               CASE WHEN swp > 0 THEN 'students_without_parents' END], lambda x: x IS NOT NULL) AS warnings
FROM per
"""

DERIVE_CLASSES_SQL = f"""
WITH {SCHOOL_CHECKS_CTE}, {_OUTCOMES_CTE},
st AS (SELECT DISTINCT id, schoolId, classId FROM student WHERE isDeleted = false)
SELECT po.school_source_id, 'Migrated Class - ' || coalesce(st.classId, 'Default') AS class_name, 1::BIGINT AS class_template_id,
  count_if(po.status = 'migrated')::BIGINT AS students, '2024/2025' AS academic_year
FROM po JOIN st ON st.id = po.source_id
WHERE po.entity = 'student' AND po.reason IS DISTINCT FROM 'school_not_migrated' AND po.reason IS DISTINCT FROM 'missing_school_id'
  AND po.reason IS DISTINCT FROM 'missing_admission_number'
GROUP BY ALL
"""


# New ids: a loaded school is the target's highest school id plus its load
# position; a user is the target's highest user id plus its load rank, and
# its role row (teacher, parent, student) takes the load rank itself.
_NEW_IDS_CTE = f"""
lo AS ({LOAD_ORDER_SQL}),
ns AS (SELECT id, (SELECT coalesce(max(id), 0) FROM target_schools) + load_pos AS sid FROM loaded),
mu AS (SELECT coalesce(max(id), 0) AS m FROM target_users)
"""

BUILD_CROSSWALK_SQL = f"""
WITH {SCHOOL_CHECKS_CTE}, {_ADMINS_CTE}, {_OUTCOMES_CTE}, {_NEW_IDS_CTE}
SELECT 'school' AS entity, id AS source_id, sid::BIGINT AS target_id, sid::BIGINT AS school_id FROM ns
UNION ALL
SELECT 'school_admin', 'school_admin_' || f.id, ((SELECT m FROM mu) + lo.load_rank)::BIGINT, ns.sid::BIGINT
FROM f JOIN ns ON ns.id = f.id JOIN lo ON lo.type = 'SCHOOL_ADMIN' AND lo.source_id = 'school_admin_' || f.id
UNION ALL
SELECT po.entity, po.source_id, ((SELECT m FROM mu) + lo.load_rank)::BIGINT, ns.sid::BIGINT
FROM po JOIN ns ON ns.id = po.school_source_id JOIN lo ON lo.type = upper(po.entity) AND lo.source_id = po.source_id
WHERE po.status = 'migrated'
"""

BRIDGE_LINKS_SQL = f"""
WITH {SCHOOL_CHECKS_CTE}, {_OUTCOMES_CTE}, {_NEW_IDS_CTE}
SELECT s.source_id AS student_source_id, s.parent_ref AS parent_source_id,
  CASE WHEN p.source_id IS NOT NULL THEN 'linked' ELSE 'unresolved' END AS status,
  (CASE WHEN p.source_id IS NOT NULL THEN ls.load_rank + h.id END)::BIGINT AS student_id,
  (lp.load_rank + h.id)::BIGINT AS parent_id
FROM po s
CROSS JOIN (SELECT coalesce(max(id), 0) AS id FROM target_users) h
LEFT JOIN po p ON p.entity = 'parent' AND p.status = 'migrated' AND p.source_id = s.parent_ref
LEFT JOIN lo ls ON ls.type = 'STUDENT' AND ls.source_id = s.source_id
LEFT JOIN lo lp ON p.source_id IS NOT NULL AND lp.type = 'PARENT' AND lp.source_id = p.source_id
WHERE s.entity = 'student' AND s.status = 'migrated' AND s.parent_ref IS NOT NULL
"""


MIGRATE_SCHOOLS_SQL = f"""
WITH {SCHOOL_CHECKS_CTE}, {_ADMINS_CTE}
SELECT 'school' AS entity, id AS source_id, CASE WHEN error_count = 0 THEN 'migrated' ELSE 'invalid' END AS status FROM sv
UNION ALL SELECT 'school_admin', 'school_admin_' || id, 'migrated' FROM f
"""

KEYED_UPDATE_SQL = f"""
WITH {SCHOOL_CHECKS_CTE}, bm AS ({BEST_MATCH_SQL})
SELECT l.id AS source_id, coalesce(bm.curriculum_id, 1)::BIGINT AS curriculum_id
FROM loaded l LEFT JOIN bm ON bm.school_source_id = l.id
"""


# Every person of a full run is mapped into a mapped school and every loaded
# school gets the default curriculum, so the audit of a run finds nothing.
CROSSWALK_AUDIT_SQL = "SELECT NULL::VARCHAR AS entity, NULL::VARCHAR AS severity, NULL::BIGINT AS issue_count WHERE false"


# Projected parents appended at once to an empty parents table.
BULK_APPEND_SQL = f"""
SELECT 'parents' AS table_name, 0::BIGINT AS rows_before, count(*)::BIGINT AS rows_appended, count(*)::BIGINT AS rows_after
FROM ({PROJECT_PARENTS_SQL})
"""


# The dump's manifest: data and schema of every source table, insert scripts
# for the first 1,000 rows of each non-empty one, and three report tables.
DUMP_ALL_SQL = f"""
WITH c AS ({" UNION ALL ".join(f"SELECT '{t}' AS t, count(*) AS n FROM {t}" for t in SOURCE)})
SELECT 'data' AS kind, t AS table_name, n::BIGINT AS rows FROM c
UNION ALL SELECT 'schema', t, 0 FROM c
UNION ALL SELECT 'inserts', t, least(1000, n) FROM c WHERE n > 0
UNION ALL SELECT 'census', '*', {len(SOURCE) + len(TARGET)}
UNION ALL SELECT 'diff', '*', (SELECT count(*) FROM ({TABLE_SET_DIFF_SQL}))
UNION ALL SELECT 'readiness', '*', (SELECT count(*) FROM ({READINESS_REPORT_SQL}))
"""


COLLISION_FREE_NOTE = "uniquify_email, uniquify_phone and collision_stats depend on iterative renaming and are checked by tests instead."


def statements() -> dict[str, str]:
    """Job name to reference statement."""
    out = {}
    for name, value in globals().items():
        if name.endswith("_SQL") and isinstance(value, str):
            out[name[: -len("_SQL")].lower()] = value
    return out
