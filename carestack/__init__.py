"""carestack: a PySpark clinical records warehouse.

FHIR R4 bundle files are loaded into a typed raw table, flattened into
staging tables, enriched with reasons and claim costs, and published as a
star schema with reports and data-quality checks. Every job is a Spark
DataFrame plan; see ``carestack.plans.queries`` for one entry point per job
and ``carestack.plans.warehouse`` for the jobs that write tables.
"""
