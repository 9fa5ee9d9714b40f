"""Order lifecycle analytics: milestones, status paths and dwell times."""
