"""Video, playlist and audience reports that supplement the dashboard."""
