"""Progress events of runs, appended to a table while a job takes the runs from step to step."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.operators.match import as_timestamp
from rollcall.operators.progress import DONE_STAGE, ERROR_STAGE
from rollcall.schemas import PROGRESS_EVENTS

# The steps of a run in order: stage, percent and message.
STEPS = [
    ("Validación", 5, "Archivo recibido"),
    ("Extracción", 10, "Leyendo usuarios"),
    ("Extracción", 20, "Usuarios leídos"),
    ("Conexión BD", 30, "Abriendo las tablas"),
    ("Carga", 35, "Comprobando límites"),
    ("Carga", 40, "Límites comprobados"),
    ("Carga", 50, "Usuarios cargados"),
    ("Cruce", 60, "Leyendo el directorio"),
    ("Cruce", 65, "Comparando usuarios"),
    ("Cruce", 70, "Usuarios comparados"),
    ("Cruce", 80, "Informe guardado"),
    ("Finalización", 85, "Contando resultados"),
    ("Finalización", 90, "Resultados contados"),
    ("Finalización", 95, "Resultados disponibles"),
    ("Limpieza", 100, "Borrando datos intermedios"),
    (DONE_STAGE, 100, "Proceso terminado"),
]
# Numbers of the steps at which rows are read, limits checked, rows staged and the report stored.
READ, CHECKED, LOADED, MATCHED = 3, 6, 7, 11


class RunProgress:
    """Appends events to the table at ``path`` as they happen, so that ``latest_progress`` can follow it as a stream.

    ``before`` is added to all sequence numbers, so that the events of a later attempt of a run follow those of earlier ones.
    """

    def __init__(self, path: str, before: int = 0) -> None:
        self.path, self.before, self.last, self.done = path, before, dt.datetime.min, 0

    def _append(self, runs: DataFrame, events: list[tuple[int, str, int, str]]) -> None:
        self.last = max(self.last, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))  # also where the clock was set back
        rows = F.inline(F.array(*[F.struct(F.lit(self.before + seq).cast("long").alias("seq"), F.lit(percent).alias("percent"), F.lit(stage).alias("stage"),
                                           F.lit(message).alias("message")) for seq, stage, percent, message in events]))
        now = as_timestamp(self.last)
        out = runs.select("run_id", rows).withColumns({"emitted_at": now, "received_at": now})
        out.select(*PROGRESS_EVENTS.names).coalesce(1).write.mode("append").parquet(self.path)

    def reach(self, runs: DataFrame, step: int) -> None:
        """All of ``runs`` (distinct run_ids) got through the steps up to number ``step``."""
        self._append(runs, [(k + 1, *STEPS[k]) for k in range(self.done, step)])
        self.done = step

    def fail(self, runs: DataFrame, message: str) -> None:
        """``runs`` ended behind the last step reached."""
        self._append(runs, [(self.done + 1, ERROR_STAGE, 0, message)])
