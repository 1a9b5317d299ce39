-- uses: position_faults
FROM position_faults
