{{hourly_bar_rollup}}
