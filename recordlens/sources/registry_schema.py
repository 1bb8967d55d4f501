"""Column names of the study-registry export."""

from __future__ import annotations

# Export header names of the registry download, in their published order,
# and the snake_case column each one binds to.
EXPORT_COLUMNS = [
    ("NCT Number", "nct_number"),
    ("Study Title", "study_title"),
    ("Acronym", "acronym"),
    ("Study Status", "study_status"),
    ("Conditions", "conditions"),
    ("Interventions", "interventions"),
    ("Sponsor", "sponsor"),
    ("Collaborators", "collaborators"),
    ("Enrollment", "enrollment"),
    ("Funder Type", "funder_type"),
    ("Study Type", "study_type"),
    ("Study Design", "study_design"),
    ("Start Date", "start_date"),
    ("Completion Date", "completion_date"),
    ("Last Update Posted", "last_update_posted"),
]

EXPORT_NAMES = [name for name, _ in EXPORT_COLUMNS]
TRIAL_COLUMNS = [col for _, col in EXPORT_COLUMNS]

# The code columns whose padding the cleaning step removes.
TRIMMED_COLUMNS = ["study_status", "funder_type", "study_type"]

DERIVED_COLUMNS = ["start_dt", "completion_dt", "has_completion_date"]
CLEAN_COLUMNS = TRIAL_COLUMNS + DERIVED_COLUMNS
