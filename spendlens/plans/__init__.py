"""Plans that wire the operators into whole analyses and runnable jobs."""
