"""Declared schemas of the raw feeds and reference tables.

Tables are always read with these schemas, never inferred, so a feed that
changes a type fails loudly instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, B, D = T.StringType(), T.IntegerType(), T.LongType(), T.BooleanType(), T.DateType()
TS = T.TimestampNTZType()
DEC52, DEC74, DEC102, DEC122 = (T.DecimalType(5, 3), T.DecimalType(7, 4),
                                T.DecimalType(10, 2), T.DecimalType(12, 2))


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


EVIDENCE_ITEM = T.StructType([T.StructField("source", S), T.StructField("excerpt", S)])

RAW_MEMBERS = _schema(
    ("member_id", S), ("contract_id", S), ("plan_id", S), ("state_code", S), ("birth_year", I),
    ("gender_code", S), ("low_income_subsidy_code", S), ("enrollment_start_date", D),
    ("enrollment_end_date", D), ("is_active", B), ("_source_system", S), ("_load_timestamp", TS))

RAW_PHARMACY_CLAIMS = _schema(
    ("claim_id", S), ("member_id", S), ("contract_id", S), ("plan_id", S), ("ndc", S),
    ("drug_class", S), ("days_supply", I), ("fill_date", D), ("quantity_dispensed", DEC102),
    ("pharmacy_npi", S), ("prescriber_npi", S), ("paid_amount", DEC122), ("measurement_year", I),
    ("_source_system", S), ("_load_timestamp", TS))

RAW_DRUG_REFERENCE = _schema(
    ("ndc", S), ("drug_name", S), ("rxnorm_cui", S), ("therapeutic_class", S),
    ("generic_indicator", S), ("is_high_risk_elderly", B), ("_load_timestamp", TS))

RAW_MTM_INTERVENTIONS = _schema(
    ("intervention_id", S), ("member_id", S), ("contract_id", S), ("intervention_type", S),
    ("intervention_date", D), ("outcome", S), ("pharmacist_npi", S), ("notes_available", B),
    ("measurement_year", I), ("_load_timestamp", TS))

RAW_PATIENT_SAFETY_GAPS = _schema(
    ("gap_id", S), ("member_id", S), ("contract_id", S), ("measure_code", S),
    ("gap_detected_date", D), ("gap_status", S), ("risk_score", DEC52), ("evidence_summary", S),
    ("measurement_year", I), ("_load_timestamp", TS))

RAW_DOCUMENT_CHUNKS = _schema(
    ("chunk_id", S), ("doc_id", S), ("doc_title", S), ("doc_type", S), ("measure_code", S),
    ("therapeutic_class", S), ("contract_id", S), ("effective_year", I), ("severity_level", S),
    ("chunk_sequence", I), ("chunk_text", S), ("_load_timestamp", TS))

CONTRACT_USER_ACCESS_MAP = _schema(
    ("username", S), ("contract_id", S), ("granted_by", S), ("granted_at", TS))

MEASURE_DEFINITIONS = _schema(
    ("measure_code", S), ("measure_version", S), ("measure_name", S), ("measure_domain", S),
    ("description", S), ("denominator_logic_summary", S), ("numerator_logic_summary", S),
    ("exclusion_logic_summary", S), ("measurement_year", I), ("effective_start_date", D),
    ("effective_end_date", D), ("pdc_threshold", DEC52), ("star_rating_direction", S),
    ("spec_confirmed", B), ("spec_source", S), ("assumptions", S), ("cut_point_2", DEC74),
    ("cut_point_3", DEC74), ("cut_point_4", DEC74), ("cut_point_5", DEC74), ("_load_timestamp", TS))

MEMBER_EXCLUSIONS = _schema(
    ("member_id", S), ("measure_code", S), ("measurement_year", I), ("reason", S),
    ("reported_at", TS))

AGENT_CALLS = _schema(
    ("audit_id", S), ("session_id", S), ("user_name", S), ("user_role", S), ("forced_agent", S),
    ("message_text", S), ("agent_name", S), ("raw_response", S), ("request_ts", TS),
    ("response_ts", TS), ("token_count", I))

AGENT_AUDIT_LOG = _schema(
    ("audit_id", S), ("session_id", S), ("agent_name", S), ("user_role", S),
    ("query_timestamp", TS), ("query_summary", S), ("response_summary", S),
    ("tools_invoked", T.ArrayType(S)), ("retrieval_sources", T.ArrayType(EVIDENCE_ITEM)),
    ("member_count_in_scope", I), ("confidence_level", S), ("human_review_required", B),
    ("human_review_status", S), ("latency_ms", I), ("token_count", I))

REVIEW_DECISIONS = _schema(
    ("decision_id", L), ("member_id", S), ("measure_code", S), ("measurement_year", I),
    ("recommendation_type", S), ("status", S), ("notes", S), ("decided_by", S),
    ("decided_at", TS))

RAW_PHARMACIES = _schema(
    ("pharmacy_npi", S), ("pharmacy_name", S), ("dispensing_channel", S), ("state_code", S),
    ("_load_timestamp", TS))

DOCUMENTS = _schema(("doc_id", L), ("text", S), ("lang", S), ("source", S), ("n_chars", L))

EMBEDDINGS = _schema(("vec_id", L), ("embedding", T.ArrayType(T.FloatType())), ("label", I))

SCHEMAS: dict[str, T.StructType] = {
    "raw_members": RAW_MEMBERS,
    "raw_pharmacy_claims": RAW_PHARMACY_CLAIMS,
    "raw_drug_reference": RAW_DRUG_REFERENCE,
    "raw_mtm_interventions": RAW_MTM_INTERVENTIONS,
    "raw_patient_safety_gaps": RAW_PATIENT_SAFETY_GAPS,
    "raw_document_chunks": RAW_DOCUMENT_CHUNKS,
    "contract_user_access_map": CONTRACT_USER_ACCESS_MAP,
    "measure_definitions": MEASURE_DEFINITIONS,
    "member_exclusions": MEMBER_EXCLUSIONS,
    "agent_calls": AGENT_CALLS,
    "agent_audit_log": AGENT_AUDIT_LOG,
    "review_decisions": REVIEW_DECISIONS,
    "raw_pharmacies": RAW_PHARMACIES,
    "documents": DOCUMENTS,
    "embeddings": EMBEDDINGS,
}

# Required keys per raw table: a NULL or blank value makes a row unusable.
REQUIRED_KEYS: dict[str, tuple[str, ...]] = {
    "raw_members": ("member_id", "contract_id"),
    "raw_pharmacy_claims": ("claim_id", "member_id", "contract_id"),
    "raw_drug_reference": ("ndc",),
    "raw_mtm_interventions": ("intervention_id", "member_id", "contract_id"),
    "raw_patient_safety_gaps": ("gap_id", "member_id", "contract_id"),
    "raw_document_chunks": ("chunk_id", "doc_id"),
}

# Declared string widths (characters).  Every other string column is 50 wide.
STRING_WIDTHS: dict[str, int] = {
    "member_id": 20, "contract_id": 10, "plan_id": 10, "pharmacy_npi": 10, "prescriber_npi": 10,
    "pharmacist_npi": 10, "ndc": 11, "state_code": 2, "gender_code": 1,
    "evidence_summary": 2000, "chunk_text": 8192, "doc_title": 500, "doc_id": 100,
    "drug_name": 200, "therapeutic_class": 100,
}
DEFAULT_STRING_WIDTH = 50
