{{_tick_bars}}
