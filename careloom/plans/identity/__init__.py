"""Identity resolution: find person records that refer to the same patient."""
