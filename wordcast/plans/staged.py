"""Run the five build steps as a pipeline that can resume after a failure."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from wordcast.plans import steps
from wordcast.runtime.files import join_path
from wordcast.runtime.versions import VersionedFolder

STAGES = ("total", "context", "target", "unsorted", "sorted")

logger = logging.getLogger(__name__)


class StagedBuild:
    """A restartable build, with one directory for each of the `STAGES` under `run_folder`.

    Each stage attempt writes to its own versioned subdirectory, which is committed only on
    success. Partial output from a failed attempt is never read and does not block a retry.
    Restarting with different corpus files, corpus format or stop words raises an error.
    """

    def __init__(
        self, corpus: steps.CorpusFiles, run_folder: str, single_file: bool = False
    ) -> None:
        self.corpus = corpus
        self.run_folder = run_folder
        self.single_file = single_file

    def run(self, stages: Sequence[str] = STAGES) -> list[str]:
        """Run the incomplete `stages` and return their names. A failure aborts the run."""
        if unknown_stages := [stage for stage in stages if stage not in STAGES]:
            raise ValueError(f"stages must be among {STAGES}: {unknown_stages}")
        fingerprints = self.corpus.fingerprints()
        latest_versions = {stage: self._folder(stage).latest() for stage in STAGES}
        for version in filter(None, latest_versions.values()):
            if changed_inputs := [
                name
                for name in fingerprints
                if version.notes.get(name) != fingerprints[name]
            ]:
                changed_names = " and ".join(changed_inputs)
                raise ValueError(
                    f"{self.run_folder} holds stages built from another {changed_names}"
                )
        pending = [
            stage for stage in STAGES if stage in stages and not latest_versions[stage]
        ]
        share_scan = "context" in pending or "target" in pending
        for stage in pending:
            logger.info("running stage %s in %s", stage, self.run_folder)
            write_fn = partial(self.write_stage, stage, share_scan=share_scan)
            self._folder(stage).publish(write_fn, **fingerprints)
        return pending

    def output(self, stage: str) -> str:
        """Return a stage's output path, or raise if the stage has not completed."""
        return self._folder(stage).current().path

    def write_stage(self, stage: str, path: str, share_scan: bool = False) -> None:
        """Run one stage, reading any upstream stage outputs and writing to `path`."""
        corpus, spark = self.corpus, self.corpus.spark
        match stage:
            case "total":
                steps.save_total(corpus, path, share_scan)
            case "context":
                steps.save_context_stats(corpus, path)
            case "target":
                steps.save_target_stats(corpus, self.output("total"), path)
            case "unsorted":
                stats_paths = [self.output("context"), self.output("target")]
                steps.score_saved_stats(spark, stats_paths, path)
            case "sorted":
                steps.sort_saved_model(
                    spark, self.output("unsorted"), path, self.single_file
                )

    def _folder(self, stage: str) -> VersionedFolder:
        return VersionedFolder(self.corpus.spark, join_path(self.run_folder, stage))
