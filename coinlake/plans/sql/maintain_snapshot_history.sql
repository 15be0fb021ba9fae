{{snapshot_change_log}}
