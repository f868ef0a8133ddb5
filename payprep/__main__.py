from payprep.cli import main

main()
