"""Table operators over daily series: projections, filters, alignment, reductions."""
