"""The warehouse layers as lazy DataFrames.

``Layers`` wires the staging rules and the star schema together so that each
table is defined once; nothing runs until an action (a write or a collect) is
requested.  A built warehouse read back from storage exposes the same
attributes (see ``albaran.plans.warehouse.read_layers``), so marts and
dashboard views run unchanged on freshly derived or on stored tables.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from albaran.operators import staging as S
from albaran.operators import star
from albaran.session import stored
from albaran.sources.tables import Inputs


class Layers:
    """Staging, dimensions and facts derived from the raw inputs.

    Tables stay lazy, so that a query's filters and columns reach the scan and
    parts of a query that need the same lines share the dedupe shuffle.  With
    ``materialize`` the distinct lines are computed once and written to a new
    folder, for callers that use them in several ways: parts with filters of
    their own would each deduplicate all lines again.
    """

    def __init__(self, inputs: Inputs, materialize: bool = False):
        self.inputs = inputs
        self.materialize = materialize

    @property
    def spark(self):
        return self.inputs.invoice_lines.sparkSession

    @cached_property
    def trimmed(self) -> DataFrame:
        return S.overlap_trim(self.inputs.invoice_lines, self.inputs.sheets)

    @cached_property
    def deduped(self) -> DataFrame:
        lines = S.exact_dedupe(self.trimmed)
        return stored(lines, "lines") if self.materialize else lines

    @cached_property
    def canonical(self) -> DataFrame:
        return S.canonical_description(self.deduped)

    @cached_property
    def labelled(self) -> DataFrame:
        return S.labelled_lines(self.deduped)

    @cached_property
    def staging(self) -> DataFrame:
        return S.attach_description(self.labelled, self.canonical)

    @cached_property
    def calendar(self) -> DataFrame:
        return star.calendar_dimension(self.labelled)

    @cached_property
    def customers(self) -> DataFrame:
        return star.customer_dimension(self.labelled)

    @cached_property
    def products(self) -> DataFrame:
        return star.product_dimension(self.labelled, self.canonical)

    @cached_property
    def countries(self) -> DataFrame:
        return star.country_dimension(self.labelled, self.inputs.country_regions)

    @cached_property
    def line_fact(self) -> DataFrame:
        return star.line_fact(self.labelled)

    @cached_property
    def invoices(self) -> DataFrame:
        return star.invoice_header_fact(self.line_fact)

    @cached_property
    def identified_sales(self) -> DataFrame:
        return star.identified_sales(self.line_fact)
