"""Each job against the SQL statement of what it returns, run in DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from contactflow.operators import catalog, contacts, matching, progress, reports, speakers
from contactflow.streaming import incremental
from tests.compare import diff, duck_rows, spark_rows
from tests.conftest import register_views

CASES = [
    (speakers.dedupe_page_job, speakers.FIRST_ROW_PER_PAGE_NAME_SQL),
    (speakers.dedupe_event_job, speakers.FIRST_ROW_PER_EVENT_PERSON_SQL),
    (speakers.dedupe_speakers_job, speakers.FIRST_ROW_PER_EXACT_PERSON_SQL),
    (speakers.cap_per_event_job, speakers.FIRST_200_PER_EVENT_SQL),
    (speakers.require_company_job, speakers.ROWS_WITH_COMPANY_SQL),
    (speakers.require_name_job, speakers.ROWS_WITH_NAME_SQL),
    (speakers.filter_industries_job, speakers.ROWS_IN_INDUSTRIES_SQL),
    (speakers.read_stage_job, speakers.STAGE_ROWS_SQL),
    (speakers.split_names_job, speakers.NAME_SPLITS_SQL),
    (speakers.normalize_text_job, speakers.COMPANY_KEY_FORMS_SQL),
    (speakers.validate_speaker_rows_job, speakers.ROW_CHECKS_SQL),
    (speakers.valid_names_job, speakers.PLAUSIBLE_NAMES_SQL),
    (speakers.guess_websites_job, speakers.COMPANY_WEBSITES_SQL),
]
CASES += contacts.SQL_CASES
CASES += matching.SQL_CASES
CASES += reports.SQL_CASES
CASES += catalog.SQL_CASES
CASES += progress.SQL_CASES
CASES += [
    (incremental.ingest_new_runs, incremental.CLEANED_ENRICHED_RUNS_SQL),
    (incremental.first_seen_contacts, incremental.EMAIL_KEY_COUNTS_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir, duck):
    root = os.path.join(data_dir, request.param)
    register_views(duck, root)
    return root


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_its_sql(spark, duck, folder, job, sql):
    register_views(duck, folder)
    problem = diff(spark_rows(job(spark, folder)), duck_rows(duck, sql))
    assert problem is None, problem
