"""Business reports on occupancy, care, leases, labor and marketing."""
