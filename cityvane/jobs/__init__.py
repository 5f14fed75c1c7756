"""Daily, weekly and maintenance jobs. They take paths and dates as arguments and never read the system clock."""
