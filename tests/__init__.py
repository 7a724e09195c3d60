"""Tests of the library against reference SQL, brute force and round trips."""
