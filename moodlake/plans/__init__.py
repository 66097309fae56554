"""Jobs that build and maintain the warehouse's Bronze, Silver, Gold and daily tables, and their orchestration."""
