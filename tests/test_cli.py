"""The command line lists jobs and runs one."""

import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _run(*args, cwd):
    env = dict(os.environ, PYTHONPATH=ROOT)
    return subprocess.run([sys.executable, "-m", "hirelens", *args], cwd=cwd, env=env, capture_output=True, text=True, timeout=600)


def test_list_names_every_job(scratch):
    out = _run("list", cwd=scratch)
    assert out.returncode == 0
    names = {line.split()[0] for line in out.stdout.splitlines() if line.strip()}
    assert {"top_skills", "dash_bundle", "normalize_search_pages"} <= names


def test_run_writes_a_result(data_dir, scratch):
    out = _run("run", "jobs_by_region", f"{data_dir}/sf0.001", "--master", "local[2]", "--out", f"{scratch}/out", "--format", "csv", cwd=scratch)
    assert out.returncode == 0, out.stderr[-2000:]
    parts = [f for f in os.listdir(f"{scratch}/out") if f.startswith("part-")]
    assert parts


def test_run_takes_filters_and_an_output(data_dir, scratch):
    out = _run("run", "dash_jobs_by_city", f"{data_dir}/sf0.001", "--master", "local[2]", "--city", "nowhere", cwd=scratch)
    assert out.returncode == 0 and "|city" in out.stdout, out.stderr[-2000:]
    assert len([line for line in out.stdout.splitlines() if line.startswith("|")]) == 1
    refused = _run("run", "top_skills", f"{data_dir}/sf0.001", "--master", "local[2]", "--city", "Lund", cwd=scratch)
    assert refused.returncode != 0 and "top_skills takes no city" in refused.stderr
    out = _run("run", "write_processed_csv", f"{data_dir}/sf0.001", "--master", "local[2]", "--output", f"{scratch}/tables", cwd=scratch)
    assert out.returncode == 0 and {"job_ads", "skills", "job_ad_skills"} <= {f.removesuffix(".csv") for f in os.listdir(f"{scratch}/tables")}
