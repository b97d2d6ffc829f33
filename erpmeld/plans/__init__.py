"""DataFrame plans: product builds, reports and audits.

Every function here takes and returns DataFrames and starts no Spark job;
systems are kept apart by carrying ``SOURCE_SYSTEM_ERP`` in every join,
window and grouping key, so all systems run in one plan yet never match each
other's rows.
"""
