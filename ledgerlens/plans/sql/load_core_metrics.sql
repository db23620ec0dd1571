-- The core-metric dimension.
SELECT line_item, metric_category FROM core_metric_map
