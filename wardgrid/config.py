"""Extraction options as one frozen object."""

from __future__ import annotations

from dataclasses import dataclass

EXIT_POINTS = ("Raw", "Outlier_removal", "Impute", "All")


@dataclass(frozen=True)
class ExtractConfig:
    """Cohort limits, bucket width and cleaning options of one extraction.

    age_min, los_min, los_max: adult stays of los_min to los_max hours.
    width_hours: bucket width.  patient_group: 'generic', 'arf', 'shock', 'chf' or 'copd'
    (case ignored); custom_ids: optional stay ids that always restrict the
    cohort; ids_file: a CSV file of stay ids that does the same, for long lists.
    exit_point: last stage written.  no_removal: skip outlier
    masking.  stay_mean_fill: use the stay mean in imputation.  seed: split
    seed.
    """

    age_min: float = 18
    los_min: int = 24
    los_max: int = 240
    width_hours: int = 1
    patient_group: str = "generic"
    custom_ids: tuple[int, ...] | None = None
    ids_file: str | None = None
    exit_point: str = "All"
    no_removal: bool = False
    stay_mean_fill: bool = True
    seed: int = 41

    def __post_init__(self):
        if self.exit_point not in EXIT_POINTS:
            raise ValueError(f"exit_point must be one of {EXIT_POINTS}")
        if self.patient_group.lower() not in ("generic", "arf", "shock", "chf", "copd"):
            raise ValueError("patient_group must be generic, arf, shock, chf or copd")


DEFAULT = ExtractConfig()
