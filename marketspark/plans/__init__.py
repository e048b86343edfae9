"""End-to-end jobs: histories, panels, premiums, maintenance, dashboard data, refresh."""
