SELECT * FROM monitor_overview
